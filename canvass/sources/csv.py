"""CSV readers with declared schemas.

Schemas are declared, never inferred: an integer column with a blank stays
a 64-bit integer column with a NULL, and a malformed number fails the read.
Records are one per line so large files split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.operators.columns import rename_all, without_dots
from canvass.sources.schemas import LONG_RESULTS_SCHEMA, WIDE_METADATA_SCHEMA


# Only an unquoted empty field is NULL; a quoted empty field ("") is empty text.
# The reader's own NULL marker is set to a character no field holds alone.
_NO_NULL_MARKER = "\u0000"


def _reader(spark: SparkSession, schema: T.StructType):
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .option("multiLine", "false")
        .option("nullValue", _NO_NULL_MARKER)
        # Parse every column, also when few are asked for, so that a malformed number always fails.
        .option("columnPruning", "false")
    )


def read_long_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read long scraped results from CSV files with the fixed 18-column schema."""
    return _reader(spark, LONG_RESULTS_SCHEMA).csv(paths)


def write_csv(
    df: DataFrame, path: str, compression: str | None = None, rows_per_file: int | None = None
) -> None:
    """Write CSV with a header; NULL is an empty field and empty text is ''.

    Most codecs make files that only one task can read; ``rows_per_file`` keeps
    those small enough to share out.
    """
    (
        df.write.mode("overwrite")
        .option("compression", compression or "none")
        .option("maxRecordsPerFile", str(rows_per_file or 0))
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def wide_schema(header: Sequence[str], rules: ElectionRules = DEFAULT_RULES) -> T.StructType:
    """Schema of a wide file from its header: known metadata, then BIGINT votes."""
    known = {f.name: f.dataType for f in WIDE_METADATA_SCHEMA.fields}
    return T.StructType(
        [T.StructField(name, known.get(name, T.LongType())) for name in header]
    )


def read_wide_csv(
    spark: SparkSession, path: str, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """Read a wide returns CSV whose header names the candidates.

    Only the header line is read to build the schema; the dots of candidate
    headers are then removed from the column names.
    """
    header = spark.read.option("header", "true").option("escape", '"').csv(path).columns
    df = _reader(spark, wide_schema(header, rules)).csv(path)
    return rename_all(df, without_dots)
