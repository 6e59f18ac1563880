"""The streaming upsert: any batch split, late rows and restarts give the cleaned result."""

from __future__ import annotations

import itertools
import os
import shutil

import pytest
from pyspark.sql import functions as F

from canvass.operators import warehouse as wh
from canvass.sources import tables
from canvass.streaming import upsert
from tests.compare import rows_of


def _split(spark, df, folder, parts):
    """Write ``parts`` files whose rows are shuffled across scrape times."""
    os.makedirs(folder, exist_ok=True)
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"batch-{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, source):
    """Add the part files of ``paths`` to the stream's source folder (stream stopped)."""
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(source, os.path.basename(path) + "-" + name)
                try:
                    os.link(os.path.join(path, name), target)
                except OSError:
                    shutil.copyfile(os.path.join(path, name), target)


def test_upsert_matches_batch_cleaning_across_restarts(spark, small, scratch):
    raw = tables.precinct_results(spark, small)
    expected = rows_of(wh.clean_long(raw))
    staged = _split(spark, raw, os.path.join(scratch, "staged"), 5)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    target = os.path.join(scratch, "target")
    checkpoint = os.path.join(scratch, "checkpoint")

    _move_in(staged[:2], source)
    first = upsert.start_upsert(
        spark, source, target, checkpoint, max_files_per_trigger=1
    )
    first.awaitTermination()
    partial = upsert.read_target(spark, target).count()
    assert 0 < partial

    _move_in(staged[2:], source)
    second = upsert.start_upsert(
        spark, source, target, checkpoint, max_files_per_trigger=2
    )
    second.awaitTermination()
    final = upsert.read_target(spark, target)
    assert rows_of(final) == expected
    assert final.columns == wh.clean_long(raw).columns

    replay = upsert.start_upsert(spark, source, target, checkpoint)
    replay.awaitTermination()
    assert rows_of(upsert.read_target(spark, target)) == expected


def test_replayed_batch_changes_nothing(spark, small, scratch):
    raw = tables.precinct_results(spark, small)
    target = os.path.join(scratch, "target")
    upsert.create_target(spark, target)
    upsert.store_batch(raw, 0, target)
    once = rows_of(upsert.read_target(spark, target))
    upsert.store_batch(raw, 0, target)
    assert rows_of(upsert.read_target(spark, target)) == once


def test_late_rows_replace_only_when_preferred(spark, scratch):
    from tests import fixtures

    target = os.path.join(scratch, "target")
    upsert.create_target(spark, target)

    numbers = itertools.count()

    def merge(rows):
        upsert.store_batch(fixtures.long_rows(spark, rows), next(numbers), target)
        return {
            (r.PRECINCT_CODE, r.CANDIDATE_NAME): (r.VOTES, r.SCRAPED_AT, r.SOURCE)
            for r in upsert.read_target(spark, target).collect()
        }

    later = (1, "A", "Senator", 5, 10, 100, "2025-05-14 00:00:00", "m2")
    assert merge([later]) == {(1, "A"): (5, "2025-05-14 00:00:00", "m2")}
    older = (1, "A", "Senator", 9, 10, 100, "2025-05-13 00:00:00", "m1")
    assert merge([older]) == {(1, "A"): (5, "2025-05-14 00:00:00", "m2")}
    same_time_smaller_source = (1, "A", "Senator", 5, 10, 100, "2025-05-14 00:00:00", "m1")
    local = (1, "M", "Mayor", 7, 7, 100, "2025-05-15 00:00:00", "m1")
    assert merge([same_time_smaller_source, local]) == {
        (1, "A"): (5, "2025-05-14 00:00:00", "m1")
    }


def test_stream_reads_a_table_stored_as_a_folder(spark, small, scratch):
    from canvass.plans import jobs

    root = os.path.join(scratch, "data")
    raw = tables.precinct_results(spark, small)
    raw.repartition(3).write.parquet(tables.table_path(root, "precinct_results"))
    got = jobs.scrape_upsert_stream(spark, root)
    assert rows_of(got) == rows_of(wh.clean_long(raw))


def test_crash_in_a_batch_loses_nothing(spark, small, scratch, monkeypatch):
    """A batch that fails after its write is replayed; rows of earlier batches stay."""
    raw = tables.precinct_results(spark, small)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    target, checkpoint = os.path.join(scratch, "target"), os.path.join(scratch, "checkpoint")
    staged = _split(spark, raw, os.path.join(scratch, "staged"), 2)
    _move_in(staged[:1], source)
    upsert.start_upsert(spark, source, target, checkpoint).awaitTermination()
    before = rows_of(upsert.read_target(spark, target))
    store = upsert.store_batch

    def crash(batch, *rest):
        store(batch.limit(5), *rest)
        raise RuntimeError("the process ends here")

    _move_in(staged[1:], source)
    monkeypatch.setattr(upsert, "store_batch", crash)
    with pytest.raises(Exception, match="ends here"):
        upsert.start_upsert(spark, source, target, checkpoint).awaitTermination()
    assert sum(rows_of(upsert.read_target(spark, target)).values()) >= sum(before.values())
    monkeypatch.setattr(upsert, "store_batch", store)
    upsert.start_upsert(spark, source, target, checkpoint).awaitTermination()
    assert rows_of(upsert.read_target(spark, target)) == rows_of(wh.clean_long(raw))


def test_compaction_keeps_the_rows_and_drops_the_history(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "precinct_results.parquet"))
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "target")
    raw.repartition(5).write.parquet(source)

    def run():
        upsert.start_upsert(spark, source, target, os.path.join(scratch, "chk"), max_files_per_trigger=1).awaitTermination()

    run()
    before = rows_of(upsert.read_target(spark, target))
    assert upsert.compact_target(spark, target) == 3
    assert rows_of(upsert.read_target(spark, target)) == before
    plan = upsert.read_target(spark, target)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_batch" in plan and "> 3)]" in plan
    assert upsert.compact_target(spark, target) == 3
    # A compaction that died before its log entry leaves rows that nobody reads.
    raw.limit(3).write.parquet(f"{target}.compacted/rows-unfinished")
    raw.repartition(2).write.mode("append").parquet(source)
    run()
    assert upsert.compact_target(spark, target) == 5
    assert rows_of(upsert.read_target(spark, target)) == before
