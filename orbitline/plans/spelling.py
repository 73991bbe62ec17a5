"""Correcting hand-typed sensor classes to those of the chart list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..session import scratch_path
from ..sources.sinks import write_report

MAX_EDITS = 3


def comparable(text: Column) -> Column:
    """Text in lower case with every run of white space as one blank."""
    return F.regexp_replace(F.lower(text), r"\s+", " ")


def nearest_class(piece: Column, listed: list[str], max_edits: int) -> Column:
    """The listed class fewest edits away and their number, the earlier one in a tie; null beyond ``max_edits``.

    The distance is cut off there, so unlike classes cost little.
    """
    near = [F.struct(F.levenshtein(comparable(piece), comparable(F.lit(name)), max_edits).alias("edits"),
                     F.lit(rank).alias("rank"), F.lit(name).alias("corrected")) for rank, name in enumerate(listed)]
    return F.array_min(F.filter(F.array(*near), lambda match: match["edits"] >= 0))


def class_corrections(classes: DataFrame, listed: list[str] = config.SENSOR_CLASSES, max_edits: int = MAX_EDITS) -> DataFrame:
    """Every unlisted spelling in ``classes`` (``platform_id``, ``sensor``), piece by piece, with the class it means.

    Spellings are reduced to distinct ones before any is compared, and each
    is compared to the configured list only.  Classes run together by ``;``
    are corrected each by itself.
    """
    spellings = (classes.filter(~F.col("sensor").isin(*listed)).groupBy(F.col("sensor").alias("spelling"))
                 .agg(F.count_distinct("platform_id").alias("platforms")))
    trimmed = F.transform(F.split("spelling", ";"), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    pieces = spellings.select("spelling", "platforms", F.posexplode(F.filter(trimmed, lambda p: p != "")).alias("at", "piece"))
    return (pieces.withColumn("_near", nearest_class(F.col("piece"), listed, max_edits))
            .select("spelling", (F.col("at") + 1).cast("int").alias("position"), "piece", F.col("_near.corrected").alias("corrected"),
                    F.col("_near.edits").cast("int").alias("edits"), "platforms"))


def corrected_classes(classes: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each platform's classes once, corrected where the class that is meant is known."""
    meant = corrections.select(F.col("spelling").alias("sensor"), F.coalesce("corrected", "piece").alias("_meant"))
    return (classes.join(meant, "sensor", "left")
            .select("platform_id", F.coalesce("_meant", "sensor").alias("sensor")).distinct())


def correct_sensor_classes(classes: DataFrame, out_dir: str | None = None, max_edits: int = MAX_EDITS) -> DataFrame:
    """Write the platforms' corrected classes to a new folder; return the corrections made."""
    corrections = class_corrections(classes, max_edits=max_edits)
    write_report(corrected_classes(classes, corrections), out_dir or scratch_path(classes.sparkSession, "sensor-classes"))
    return corrections
