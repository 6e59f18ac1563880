"""The ready-made jobs and the corpus pipeline over whole data folders, odd ones too."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from canvass.llm import queries


def _lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_copies_equal_a_plain_grouping(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()
    groups: dict[str, list[int]] = {}
    for r in rows:
        groups.setdefault(_lower(r.text), []).append(r.doc_id)
    got = {tuple(r) for r in queries.document_copies(spark, odd).collect()}
    assert got == {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }


def test_archived_pages_equal_their_payloads(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(os.path.join(odd, "pages.parquet")).collect()}
    first: dict[bytes, int] = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    got = {r.page_id: r for r in queries.page_archive(spark, odd).collect()}
    assert got.keys() == pages.keys()
    for page, html in pages.items():
        again = first[html] if first[html] != page else None
        assert (got[page].payload_bytes, got[page].refers_to) == (len(html), again)
        assert got[page].record_type == ("response" if again is None else "revisit")


@pytest.mark.parametrize(
    "job, parts, part", [("document_toxicity", 3, 1), ("document_quality", 5, 0), ("document_languages", 3, 1)]
)
def test_held_out_labels_change_no_score(spark, odd, scratch, job, parts, part):
    """Labels outside the learning part are turned round; every score must stay."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % parts == part
    for name, labels in (("documents", ["lang"]), ("labels", ["quality", "toxic"])):
        table = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        for label in labels:
            other = F.lit("xx") if label == "lang" else 1 - F.col(label)
            table = table.withColumn(label, F.when(held_out, other).otherwise(F.col(label)))
        table.coalesce(1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    run = getattr(queries, job)
    plain, turned = ({r.doc_id: r for r in run(spark, root).collect()} for root in (odd, scratch))
    assert plain.keys() == turned.keys()
    for doc_id, row in plain.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % parts == part)
        assert row.score == pytest.approx(turned[doc_id].score)


@pytest.mark.parametrize("rows", [None, 0])
def test_pipeline_runs_on_odd_and_empty_tables(spark, odd, scratch, rows):
    """Extra columns are named like those that the stages use inside."""
    for name in ("documents", "labels"):
        table = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        if name == "documents":
            table = table.withColumns({"_md5": F.lit("own"), "_parts": F.lit(1)})
        (table if rows is None else table.limit(rows)).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    done = corpus_pipeline.run(spark, scratch)
    texts = done.select("decoded", "ids").collect()
    assert bool(texts) == (rows is None) and all(r.ids or not r.decoded for r in texts)
