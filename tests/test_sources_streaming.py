"""Envelopes, report fetching, snapshots, sinks and incremental key-date tables."""

import json
import pickle
from collections import Counter
import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orbitline.plans.key_dates import first_dates
from orbitline.sources.catalog import Catalog
from orbitline.sources.snapshot import load_snapshot, read_snapshot_table
from orbitline.streaming.key_dates import append_corrections, corrected_key_dates, first_streamed_dates, stream_key_dates


def scratch() -> str:
    return tempfile.mkdtemp(prefix="orbitline-test-")


def envelope_text(key, records):
    return json.dumps({key: records}, ensure_ascii=False)


def test_snapshot_counts_and_quarantine(spark, odd):
    target = scratch() + "/snapshot"
    stats = {r.table_name: r for r in load_snapshot(spark, odd, target).collect()}
    assert len(stats) == 12
    dates = Catalog(spark, odd).platform_dates
    assert stats["platform_dates"].rows_read == dates.count()
    assert stats["platform_dates"].distinct_rows == dates.distinct().count()
    landed = read_snapshot_table(spark, target, "platform_dates")
    assert landed.count() + read_snapshot_table(spark, target, "quarantine_platform_dates").count() == dates.count()
    assert {"_file", "_row"} <= set(landed.columns)
    assert {r.table_name: r for r in load_snapshot(spark, odd, f"{target}-again").collect()} == stats


def test_stream_matches_batch_first_dates_across_restarts(spark, sf0001):
    dates = Catalog(spark, sf0001).platform_dates
    src, work = Path(scratch()) / "incoming", scratch()
    rows = dates.collect()
    random.Random(1).shuffle(rows)
    rows += rows[:40]  # late exact repeats
    chunks = [rows[i::3] for i in range(3)]
    for i, chunk in enumerate(chunks[:2]):
        spark.createDataFrame(chunk, dates.schema).write.parquet(str(src / f"part{i}"))
    stream_key_dates(spark, str(src / "*"), work)
    # As if the job had stopped after writing its last rows and before noting that it had.
    last = max((p for p in Path(f"{work}/progress/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    spark.createDataFrame(chunks[2], dates.schema).write.parquet(str(src / "part2"))
    stream_key_dates(spark, str(src / "*"), work)
    assert spark.read.parquet(f"{work}/rows").count() == len(rows)
    want = first_dates(dates, "platform_id", "platform_date_id")
    assert Counter(map(tuple, first_streamed_dates(spark, work).collect())) == Counter(map(tuple, want.collect()))


def test_corrections_are_order_free_and_idempotent(spark, sf0001):
    dates = Catalog(spark, sf0001).platform_dates
    batches = [dates.filter(F.col("platform_date_id") % 4 == i) for i in range(4)]
    t1, t2 = scratch() + "/t", scratch() + "/t"
    for b in batches:
        append_corrections(b, t1)
    for i in [3, 1, 1, 0, 2, 3]:
        append_corrections(batches[i], t2)
    a = corrected_key_dates(spark, t1).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, corrected_key_dates(spark, t2).collect()))
    last = {}
    for r in dates.collect():
        k = (r.platform_id, r.date_type)
        if k not in last or r.platform_date_id > last[k][0]:
            last[k] = (r.platform_date_id, r.date)
    assert {(r.platform_id, r.date_type): (r.last_id, r.date_text) for r in a} == last


class _UnsetConf:
    def get(self, key, default=None):
        return default

    def set(self, key, value):
        raise AssertionError("core settings cannot be changed in a running session")


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path + "/ctx"


class _Session:
    def __init__(self, master):
        self.conf, self.sparkContext = _UnsetConf(), _Context(master)


def test_checkpoint_folder_when_unset():
    from orbitline.session import checkpoint_dir
    local = _Session("local[2]")
    first = checkpoint_dir(local)
    assert Path(first).is_dir() and local.sparkContext.dir == "file:" + first + "/ctx"
    assert checkpoint_dir(local) == local.sparkContext.dir
    with pytest.raises(RuntimeError):
        checkpoint_dir(_Session("spark://cluster:7077"))
