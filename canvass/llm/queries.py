"""Ready-made jobs over the tables of a data folder.

Every function takes a session and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet, and reads each table whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import (
    bpe,
    exact_dedup,
    language,
    licenses,
    merkle,
    mixing,
    near_dedup,
    quality,
    toxicity,
    url_templates,
    vector_search,
    warc,
)
from canvass.llm import hard_negatives as negatives
from canvass.llm.columns import ascii_lower, hash_part
from canvass.session import materialize_table, work_path
from canvass.sources.tables import read_table

URL_RULES = (
    url_templates.Rule("org/", "allow"),
    url_templates.Rule("example.org/es/", "block"),
    url_templates.Rule("example.org/en/1", "block"),
    url_templates.Rule("com/fr/", "allow"),
    url_templates.Rule("com/de/", "block"),
)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_templates.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of equal texts; the largest id stays."""
    docs = read_table(spark, root, "documents")
    return exact_dedup.duplicate_groups(docs, ascii_lower(F.col("text")), keep="max").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest neighbours by inner product for every fiftieth embedding."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", vector_search.quantise(F.col("embedding")).alias("vector")
    )
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.words_taken(*mixing.mix_sources(read_table(spark, root, "documents")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to test on."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = hash_part(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to test on."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = hash_part(F.col("doc_id"), 5) == 0
    good = labels.filter(~held_out).select("doc_id", F.col("quality").alias("good"))
    return quality.score_quality(docs, quality.fit_quality(docs, good)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the labelled texts is held out to test on."""
    docs = read_table(spark, root, "documents")
    held_out = hash_part(F.col("doc_id"), 3) == 1
    return language.predict_languages(docs, language.fit_languages(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), words=2, percent=80)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as WARC and list what the archives hold."""
    path = work_path(spark, "warc")
    warc.write_warc(read_table(spark, root, "pages"), path)
    records = materialize_table(
        warc.read_warc(spark, path).select(
            F.regexp_extract("record_id", "([0-9-]+)>$", 1).cast("long").alias("page_id"),
            F.col("type").alias("record_type"),
            F.regexp_extract("refers_to", "([0-9-]+)>$", 1).cast("long").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
        ),
        "warc-records",
    )
    revisited = records.filter("record_type = 'response'").select(
        F.col("page_id").alias("_page"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest")
    )
    return records.join(revisited, records["refers_to"] == revisited["_page"], "left").select(
        "page_id",
        F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    tokenizer = bpe.load_tokenizer(tokenizer_file or default_tokenizer())
    encoded = bpe.encode_documents(read_table(spark, root, "documents"), tokenizer)
    return bpe.decode_documents(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


#: Phrases whose every place is reported, by label.
LICENSE_PHRASES = (
    licenses.Notice("cc-by", "cc by"),
    licenses.Notice("gpl", "general public license"),
    licenses.Notice("reserved", "all rights reserved"),
)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document, and where they stand."""
    known = (*LICENSE_PHRASES, *licenses.NOTICES)
    labels = F.array(*[F.lit(n.label) for n in known])

    def named(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: F.get(labels, f.notice)))), ",")

    phrases = F.filter("found", lambda f: f.notice < len(LICENSE_PHRASES))
    total = F.aggregate(F.col("_phrases.places"), F.lit(0).cast("long"), lambda a, n: a + n)
    return (
        licenses.find_notices(read_table(spark, root, "documents"), known)
        .withColumn("_phrases", phrases)
        .select(
            "doc_id", "n_words", total.alias("n_base"),
            F.array_min("_phrases.first").alias("first_word"), F.array_max("_phrases.last").alias("last_word"),
            named(F.col("_phrases")).alias("base_labels"), named(F.col("found")).alias("labels"),
            F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
        )
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Hash tree over all documents; every seventh or so is altered to show that its proof then fails."""
    docs = read_table(spark, root, "documents")

    def leaf(n_chars: Column) -> Column:
        return merkle.leaf_hash([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    altered = F.when(hash_part(F.col("doc_id"), 7) == 0, leaf(F.col("n_chars") + 1))
    manifest = merkle.build_manifest(docs.withColumn("altered", altered), leaf(F.col("n_chars")), carry=["altered"])
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_hash(F.col("path")).alias("proof_sha256"),
        merkle.fold_proof(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Rows of other labels that score almost like the nearest rows of an anchor's own label."""
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", relabelled.alias("label"), vector_search.quantise(F.col("embedding")).alias("vector")
    )
    return negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)
