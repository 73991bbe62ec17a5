"""Finding benchmark passages in documents, with spaced seeds that forgive substitutions.

A spaced seed hashes a few of the words in a short window and ignores the
others, so a changed word at an ignored place leaves the hash alone.  Seeds of
the benchmark are joined to seeds of all documents.  Every hit sets a diagonal
(document position less item position).  Along it the two texts are compared
word by word, and each run in which enough words are equal is an overlap.

Everything is DataFrame expressions.  The benchmark's seeds are broadcast
while their number is small and joined by shuffle beyond that; texts are read
again only for documents with hits.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Places of a window whose words count, per seed.  However the changed words of a passage of ``MIN_WORDS`` or more
#: at ``MIN_SIMILARITY`` lie, one of its windows has none at these places.
MASKS = ((0, 1, 3, 4, 5), (0, 1, 4, 6, 8))
#: Words of the narrowest window; the wider ones leave out places past the end of a text.
SPAN = 6
MIN_WORDS = 12
MIN_SIMILARITY = 0.8
#: Seeds of the benchmark, and documents with hits, up to which they are sent to every task.
MAX_BROADCAST_SEEDS, MAX_BROADCAST_DOCS = 2_000_000, 1_000_000


def word_hashes(text: str = "text"):
    """Hashes of the lower-cased runs of letters and digits of a text; none for null."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``place`` and ``seed`` of every window of every text, under each mask, and the text's ``_size`` in words.

    Texts with fewer words than a window have no seeds.
    """
    hashed = texts.select(F.col(key), word_hashes().alias("_words"))
    # A text too short for a window has an empty array. A filter on the number of words would be moved below the
    # projection, and every text split and hashed a second time for it.
    masks = ", ".join(
        "transform(sequence(0, size(_words) - {0}), i -> xxhash64({1}L, {2}))".format(
            SPAN, number, ", ".join(f"get(_words, i + {place})" for place in mask))
        for number, mask in enumerate(MASKS))
    return (hashed.select(key, F.size("_words").alias("_size"), F.posexplode(F.expr(
                f"if(size(_words) >= {SPAN}, concat({masks}), cast(array() AS array<bigint>))")).alias("_at", "seed"))
            .select(key, (F.col("_at") % (F.col("_size") - (SPAN - 1))).alias("place"), "seed", "_size"))


def similar_runs(equal: str, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY) -> Column:
    """(low, high) of the runs of an array of booleans in which at least ``min_similarity`` are true.

    From left to right, a run begins where ``min_words`` places or more first
    reach the similarity, and grows to the right while it holds.  A stretch of
    that length and similarity always shares places with a run.
    """
    share = Fraction(str(min_similarity))
    gain, loss = share.denominator - share.numerator, share.numerator
    start = f"e - {min_words}"
    state = "named_struct('runs', {0}, 'after', {1}, 'low', {2}, 'high', {3})".format
    none, run = "cast(null AS int)", "named_struct('low', s.low, 'high', s.high)"
    # A stretch reaches the similarity when the running sum is no lower at its end than at its start.
    return F.expr(f"""
        transform(array(aggregate({equal}, array(0L), (sums, same) ->
                                  array_append(sums, element_at(sums, -1) + if(same, {gain}L, -{loss}L)))),
            sums -> aggregate(sequence({min_words}, greatest(size(sums) - 1, {min_words})),
                {state("cast(array() AS array<struct<low:int,high:int>>)", "0", none, none)},
                (s, e) -> CASE
                    WHEN get(sums, e) IS NULL THEN s
                    WHEN s.high IS NOT NULL AND get(sums, e) >= get(sums, s.low) THEN {state("s.runs", "s.after", "s.low", "e")}
                    WHEN s.high IS NOT NULL THEN {state(f"array_append(s.runs, {run})", "s.high", none, none)}
                    WHEN {start} < s.after THEN s
                    WHEN s.low IS NULL OR get(sums, {start}) < get(sums, s.low)
                    THEN {state("s.runs", "s.after", start, f"if(get(sums, e) >= get(sums, {start}), e, {none})")}
                    ELSE {state("s.runs", "s.after", "s.low", f"if(get(sums, e) >= get(sums, s.low), e, {none})")} END,
                s -> transform(if(s.high IS NULL, s.runs, array_append(s.runs, {run})), r -> r)))[0]""")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
                       min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    One row per document, item and run of similar words: ``doc_id``,
    ``item_id``, ``doc_word`` and ``item_word`` where the overlap begins, its
    ``n_words`` and the share of them that are equal, ``similarity``.  Changed
    words at the ends of an overlap are left out while it keeps ``min_words``.
    Null texts and texts under ``min_words`` words overlap nothing; repeated rows
    count once.
    """
    checkpoint_dir(docs.sparkSession)
    items = (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
             .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct())
    asked = (seeds(items, "item_id").withColumnsRenamed({"place": "_item_place", "_size": "_item_size"})
             .where(F.col("_item_size") >= min_words).distinct().checkpoint())
    if asked.count() <= MAX_BROADCAST_SEEDS:
        asked = F.broadcast(asked)
    found = (seeds(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id").join(asked, "seed")
             .select("doc_id", "item_id", "_item_size", (F.col("place") - F.col("_item_place")).alias("diagonal")).distinct()
             .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "_item_size", "diagonal")).alias("_hits")).checkpoint())
    if found.count() <= MAX_BROADCAST_DOCS:
        found = F.broadcast(found)

    # Of each text, only the words beside the item go on.
    beside = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(found, "doc_id")
              .select("doc_id", "_hits", word_hashes().alias("_doc"))
              .select("doc_id", F.explode(F.expr("""transform(_hits, h -> struct(h.item_id, h._item_size, h.diagonal,
                  slice(_doc, greatest(h.diagonal, 0) + 1, greatest(h._item_size + least(h.diagonal, 0), 0)) AS _part))""")).alias("_hit"))
              .select("doc_id", "_hit.*"))
    asked_texts = items.select("item_id", word_hashes().alias("_item")).withColumn("_item_size", F.size("_item"))
    start, end = "(_run.low + _skipped)", "(_run.high - _cut)"
    return (beside.join(asked_texts, ["item_id", "_item_size"])
            .withColumn("_from", F.greatest(-F.col("diagonal"), F.lit(0)))
            .withColumn("_equal", F.expr("transform(_part, (word, i) -> word = get(_item, i + _from))"))
            .where(F.size(F.filter("_equal", lambda same: same)) >= min_words * min_similarity - 1e-6)
            .select("doc_id", "item_id", "diagonal", "_from", "_equal",
                    F.explode(similar_runs("_equal", min_words, min_similarity)).alias("_run"))
            .withColumn("_spare", F.expr(f"_run.high - _run.low - {min_words}"))
            .withColumn("_skipped", F.expr("least(_spare, array_position(slice(_equal, _run.low + 1, _run.high - _run.low), true) - 1)"))
            .withColumn("_cut", F.expr("""least(_spare - _skipped,
                array_position(reverse(slice(_equal, _run.low + 1, _run.high - _run.low)), true) - 1)"""))
            .withColumn("n_words", F.expr(f"cast({end} - {start} AS int)"))
            .withColumn("similarity", F.expr(f"size(filter(slice(_equal, cast({start} + 1 AS int), n_words), same -> same)) / n_words"))
            .select("doc_id", "item_id", F.expr(f"cast(_from + diagonal + {start} AS int)").alias("doc_word"),
                    F.expr(f"cast(_from + {start} AS int)").alias("item_word"), "n_words", "similarity").distinct())


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark, with each passage's place."""
    return benchmark_overlaps(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
