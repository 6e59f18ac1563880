"""From raw documents to a token stream: filter, deduplicate, mix and encode.

Each stage reads what the one before it kept, as stored Parquet, and all but
the last return the columns of ``documents``, extra ones too, whatever their
names. A NULL text counts as empty. Empty texts are copies of each other, so at
most one passes deduplication, and the mix takes none, as they have no words.
Of rows that repeat id and text one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import bpe, exact_dedup, mixing, near_dedup, quality, queries
from canvass.session import materialize_table
from canvass.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text reads like those labelled good."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return quality.keep_good(docs, labels)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8."""
    return near_dedup.drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, whole or in part, as the mix of sources draws them."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each drawn text, and the text they decode to."""
    tokenizer = bpe.load_tokenizer(queries.default_tokenizer())
    return bpe.decode_documents(bpe.encode_documents(docs, tokenizer), tokenizer)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
