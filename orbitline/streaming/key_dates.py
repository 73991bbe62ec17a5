"""Key-date tables kept current as rows arrive.

Arriving rows are only ever appended, as Parquet files, and reduced when the
table is read.  The lowest (or highest) id per platform and date type wins and
distinct ids are counted, so neither the order of arrival nor a repeat, however
late, changes the result, and no state has to be kept between batches.  Spark
combines the reduction map-side, so a platform with very many revisions does
not land whole in one task.

``stream_key_dates`` is a Structured Streaming job.  Its progress lies beside
the rows it has written, and a stopped job resumes without losing or doubling
any.  ``append_corrections`` does the same for batches of corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_key_date
from ..plans.key_dates import first_dates
from ..session import scratch_path
from ..sources.catalog import table_schema
from ..sources.sinks import write_report

KEYS = ["platform_id", "date_type"]
COLUMNS = [*KEYS, "platform_date_id", "date"]


def stream_key_dates(spark: SparkSession, source: str, target_dir: str, files_per_batch: int = 1,
                     available_now: bool = True):
    """Run (or resume) the job that appends arriving key dates; returns the query.

    Rows and progress share ``target_dir``, as either is useless without the other.
    """
    rows = (spark.readStream.schema(table_schema("platform_dates"))
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = (rows.select(COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("path", f"{target_dir}/rows").option("checkpointLocation", f"{target_dir}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def first_streamed_dates(spark: SparkSession, target_dir: str) -> DataFrame:
    """The first key date per platform and date type of all rows streamed so far."""
    rows = spark.read.schema(table_schema("platform_dates")).parquet(f"{target_dir}/rows")
    return first_dates(rows, "platform_id", "platform_date_id")


def key_dates_stream_first(spark: SparkSession, catalog_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the platform key dates, write the first of each type as a table and return it."""
    root = work_dir or scratch_path(spark, "key-dates-stream")
    # A glob, so the stream accepts a single table file as well as a folder of files.
    stream_key_dates(spark, f"{catalog_dir.rstrip('/')}/platform_dates.parque[t]", root)
    return write_report(first_streamed_dates(spark, root), scratch_path(spark, "key-dates-first"))


def append_corrections(batch: DataFrame, target_dir: str) -> None:
    """Add a batch of key-date rows; adding one again changes nothing."""
    batch.select(COLUMNS).write.mode("append").parquet(target_dir)


def corrected_key_dates(spark: SparkSession, target_dir: str) -> DataFrame:
    """Per platform and date type, the latest correction with its date parsed, and how many there were."""
    latest = F.max(F.struct(F.col("platform_date_id").alias("id"), F.col("date").alias("text")))
    return (spark.read.parquet(target_dir).groupBy(*KEYS)
            .agg(latest.alias("l"), F.count_distinct("platform_date_id").alias("revisions"))
            .select(*KEYS, F.col("l.id").alias("last_id"), F.col("l.text").alias("date_text"),
                    parse_key_date("l.text").alias("date"), "revisions"))
