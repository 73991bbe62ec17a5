"""URL filtering by hand-kept rules and by path templates learnt per host.

A rule allows or blocks a host with its subdomains under a path prefix; the
longest fitting rule decides.  URLs that no rule covers are judged by their
template.  Paths form a tree per host.  Segments that vary (they hold digits,
or their parent has many children that hardly recur) become wildcards, so a
path turns into a template such as ``/en/*``.  Templates of one parent whose
shares of blocked URLs do not differ significantly are merged.  A template is
rejected when its share of blocked among labelled URLs, smoothed towards
one half, reaches a threshold; one without evidence is allowed.

Everything is DataFrame expressions over counts per distinct template, which
Spark combines before each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: (host and path prefix, verdict)
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: A segment varies when its parent has over so many children, and fewer URLs than this for each.
MANY_CHILDREN, FEW_URLS = 20, 5
#: Blocked share assumed without evidence, its weight in labelled URLs, and the least share to reject.
PRIOR_SHARE, PRIOR_WEIGHT, REJECT_SHARE = 0.5, 5.0, 0.6
#: Standard errors by which a template's share must differ from its siblings' to stand alone.
DIFFERENT = 2.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    cases = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule:string,verdict:string>"))


def path_templates(urls: DataFrame) -> DataFrame:
    """Templates of the distinct ``_known`` paths of ``urls`` (_host, _known, _labelled, _blocked).

    ``_known`` is a path whose segments with digits are wildcards already.
    Each level replaces further segments where a parent's children vary.  Below
    a parent with few paths nothing can vary, so these are done; levels go on
    until all paths are.
    """
    tree = (urls.groupBy("_host", "_known")
            .agg(F.count(F.lit(1)).alias("_urls"), F.sum("_labelled").alias("_labelled"), F.sum("_blocked").alias("_blocked"))
            .withColumn("_segments", F.filter(F.split("_known", "/"), lambda s: s != ""))
            .withColumn("_parent", F.lit("")).checkpoint())
    for level in count():
        segment = F.get("_segments", F.lit(level))
        parents = (tree.where(segment.isNotNull()).groupBy("_host", "_parent", segment.alias("_segment"))
                   .agg(F.sum("_urls").alias("_urls"), F.count(F.lit(1)).alias("_paths"))
                   .groupBy("_host", "_parent").agg(F.count(F.lit(1)).alias("_children"), F.sum("_urls").alias("_all"),
                                                    F.sum("_paths").alias("_paths")))
        varied = (F.col("_children") > MANY_CHILDREN) & (F.col("_all") < FEW_URLS * F.col("_children"))
        open_parents = parents.where(F.col("_paths") > MANY_CHILDREN).select("_host", "_parent", varied.alias("_varied"))
        rest = F.array_join(F.slice("_segments", level + 1, F.greatest(F.size("_segments") - level, F.lit(0))), "/")
        tree = (tree.join(open_parents, ["_host", "_parent"], "left")
                .withColumn("_parent", F.when(segment.isNull(), F.col("_parent"))
                            .when(F.col("_varied").isNull(), F.concat("_parent", F.lit("/"), rest))
                            .when(F.col("_varied"), F.concat("_parent", F.lit("/*")))
                            .otherwise(F.concat("_parent", F.lit("/"), segment)))
                .withColumn("_segments", F.when(F.col("_varied").isNotNull(), F.col("_segments")).otherwise(F.array().cast("array<string>")))
                .drop("_varied").checkpoint())
        if tree.where(F.size("_segments") > level + 1).isEmpty():
            return tree.select("_host", "_known", F.col("_parent").alias("template"), "_labelled", "_blocked")


def judged_templates(paths: DataFrame) -> DataFrame:
    """``_rejects`` for each template of ``paths``, as made by ``path_templates``.

    A template's own share stands when it differs from that of its parent's
    templates together by some standard errors; else theirs, merged, stands.
    Templates without labelled URLs have nothing to be merged by.
    """
    counts = (paths.groupBy("_host", "template").agg(F.sum("_labelled").alias("_n"), F.sum("_blocked").alias("_bad"))
              .withColumn("_branch", F.regexp_replace("template", "/[^/]*$", "")))
    merged = counts.groupBy("_host", "_branch").agg(F.sum("_n").alias("_all_n"), F.sum("_bad").alias("_all_bad"))
    pooled = (F.col("_all_bad") + 1) / (F.col("_all_n") + 2)
    error = F.sqrt(pooled * (1 - pooled) / F.greatest("_n", F.lit(1)))
    apart = (F.col("_n") == 0) | (F.abs(F.col("_bad") / F.greatest("_n", F.lit(1)) - pooled) > DIFFERENT * error)
    bad, n = F.when(apart, F.col("_bad")).otherwise(F.col("_all_bad")), F.when(apart, F.col("_n")).otherwise(F.col("_all_n"))
    purity = (bad + PRIOR_WEIGHT * PRIOR_SHARE) / (n + PRIOR_WEIGHT)
    return (counts.join(merged, ["_host", "_branch"])
            .select("_host", "template", purity.alias("blocked_share"), (purity >= REJECT_SHARE).alias("_rejects")))


def known_path(path: Column) -> Column:
    """The path with segments that hold digits as wildcards, without closing slashes."""
    return F.regexp_replace(F.regexp_replace(path, r"[^/]*\d[^/]*", "*"), "/+$", "")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               labelled_urls: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share`` of every row.

    URLs that a rule decides are labelled ones; ``labelled_urls`` (url,
    blocked) may add others, such as those of moderators.  Null URLs and those
    without ``://`` have an empty host and path, and are judged like others.
    """
    checkpoint_dir(pages.sparkSession)
    parts = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
             .withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
             .withColumn("_known", known_path(F.col("path"))))
    labelled = parts.select(F.col("host").alias("_host"), "_known", F.col("_rule").isNotNull().cast("long").alias("_labelled"),
                            F.coalesce(F.col("_rule.verdict") == "block", F.lit(False)).cast("long").alias("_blocked"))
    if labelled_urls is not None:
        labelled = labelled.unionByName(labelled_urls.where("blocked IS NOT NULL").select(
            url_host(F.col("url")).alias("_host"), known_path(url_path(F.col("url"))).alias("_known"),
            F.lit(1).cast("long").alias("_labelled"), F.col("blocked").cast("long").alias("_blocked")))
    paths = path_templates(labelled)
    judged = (paths.select("_host", "_known", "template").join(judged_templates(paths), ["_host", "template"])
              .select(F.col("_host").alias("host"), "_known", "template", "blocked_share", "_rejects"))
    return (parts.join(judged, ["host", "_known"], "left")
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("_rejects"), "block").otherwise("allow")).alias("verdict"),
                    "template", "blocked_share"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
