"""Streaming upsert of scraped long results into a restart-safe table.

Scraped rows arrive as an append-only stream of files. Each micro-batch
keeps the national contests, reduces itself to the preferred row per
(Precinct_Code, Candidate_Name), and merges into the target table:

* Each batch writes its preferred rows to a folder of its own, named by the
  batch's number. Nothing stored by another batch is touched, so a crash at any
  point loses nothing; a replayed batch replaces only its own folder.
* Reading keeps the preferred row per key over all folders. That choice does
  not depend on how rows are split into batches or in which order they arrive.
* ``compact_target`` merges finished batches into one table beside the target,
  so that reading costs what the live rows cost, not what ever arrived. Readers
  switch to it when its one-line log entry is committed; a crash before that
  leaves them with what they had.
* Progress lives in the stream's checkpoint folder; a restarted query resumes
  after the last committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.operators import results
from canvass.operators.columns import headers_upper
from canvass.sources.schemas import LONG_RESULTS_SCHEMA

BATCH = "_batch"

# The target: the 16 cleaned columns (ids dropped, names upper-cased) and the batch.
TARGET_SCHEMA = T.StructType(
    [
        T.StructField(f.name.upper(), f.dataType)
        for f in LONG_RESULTS_SCHEMA.fields
        if f.name not in results.UNRELIABLE_IDS
    ]
    + [T.StructField(BATCH, T.LongType())]
)


def prepare_batch(batch: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """National rows of a batch, one preferred row per key, in the target's shape."""
    national = results.national_contests(batch, rules)
    return headers_upper(results.drop_unreliable_ids(results.latest_scrape(national)))


def store_batch(
    batch: DataFrame, batch_id: int, target_path: str, rules: ElectionRules = DEFAULT_RULES
) -> None:
    """Store a batch's preferred rows, replacing what an earlier try of it left."""
    prepare_batch(batch, rules).write.mode("overwrite").parquet(f"{target_path.rstrip('/')}/{BATCH}={batch_id}")


def start_upsert(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_pattern: str | None = None,
    trigger_interval: str | None = None,
    rules: ElectionRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start streaming the files under ``source_path`` into the target table.

    ``source_path`` is a folder of Parquet files or a path pattern; new files
    are picked up as they arrive, and ``file_pattern`` keeps only matching
    file names. An
    empty target is created on first start. With ``available_now`` the query
    processes what is there and stops; otherwise it keeps running, on a
    ``trigger_interval`` such as "1 minute" when one is given.
    """
    create_target(spark, target_path)
    reader = spark.readStream.schema(LONG_RESULTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    stream = reader.parquet(source_path)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: store_batch(batch, batch_id, target_path, rules)
    ).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def create_target(spark: SparkSession, target_path: str) -> None:
    """Create an empty target table unless one exists already."""
    empty = spark.createDataFrame([], TARGET_SCHEMA)
    empty.write.mode("ignore").partitionBy(BATCH).parquet(target_path)


def _compacted_path(target_path: str) -> str:
    return f"{target_path.rstrip('/')}.compacted"


def _newest_compaction(spark: SparkSession, target_path: str) -> tuple[int, str | None]:
    """The last batch that a compaction holds, and where its rows lie; -1 without one."""
    try:
        log = spark.read.schema("upto long, folder string").json(f"{_compacted_path(target_path)}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, None
    newest = log.orderBy(F.desc("upto")).first()
    return (newest["upto"], newest["folder"]) if newest else (-1, None)


def _stored_rows(spark: SparkSession, target_path: str) -> tuple[int, DataFrame]:
    """The last compacted batch, and the compacted rows with those of all later batches."""
    upto, folder = _newest_compaction(spark, target_path)
    # Batches are partitions, so those compacted already are not read.
    rows = spark.read.schema(TARGET_SCHEMA).parquet(target_path).where(F.col(BATCH) > upto)
    if folder is not None:
        merged = spark.read.parquet(f"{_compacted_path(target_path)}/{folder}")
        rows = rows.unionByName(merged.withColumn(BATCH, F.lit(upto).cast("long")))
    return upto, rows


def compact_target(spark: SparkSession, target_path: str) -> int:
    """Merge all batches but the newest into one row per key; returns the last batch merged.

    The newest batch may still be written or written again, every earlier one
    is final, so this may run beside the stream. Files of merged batches are no
    longer read and may be removed by whoever owns the target.
    """
    done, rows = _stored_rows(spark, target_path)
    newest = rows.agg(F.max(BATCH)).first()[0]
    if newest is None or newest - 1 <= done:
        return done
    folder = f"rows-{uuid.uuid4().hex}"
    merged = results.latest_scrape(rows.where(F.col(BATCH) < newest).drop(BATCH))
    merged.write.parquet(f"{_compacted_path(target_path)}/{folder}")
    entry = spark.createDataFrame([(folder,)], "folder string").coalesce(1)
    entry.write.mode("errorifexists").json(f"{_compacted_path(target_path)}/log/upto={newest - 1}")
    return newest - 1


def read_target(spark: SparkSession, target_path: str) -> DataFrame:
    """The upserted table: one row per key with the 16 cleaned columns."""
    return results.latest_scrape(_stored_rows(spark, target_path)[1].drop(BATCH))
