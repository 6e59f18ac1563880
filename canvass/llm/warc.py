"""Write pages to WARC archives and read archives back in parallel.

A reader that starts in the middle of an archive can't trust the record marker,
since a payload may hold one. Every task lists the markers of its part of the
file, and for each the offset where its record would end. A chain of such
offsets from the start of the file runs through the true records only. Chains
are followed inside each part first; pointer jumping then joins the parts, and
markers off the chain are dropped.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.session import materialize_table

_MARKER = "WARC/1."
_END = "\r\n\r\n"
#: Archives are cut where a line starts with the marker, so a header that holds
#: the marker in a field stays whole. The line break belongs to the cut.
_CUT = "\n" + _MARKER
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_FIELD = re.compile(rb"\r\n([A-Za-z-]+):[ \t]*([^\r\n]*)")
_CANDIDATE = (
    "file string, part long, at long, size long, next long, exit long, record_id string, type string, "
    "url string, refers_to string, digest string, payload_bytes long, payload_digest string, head long"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base32.

    Five hexadecimal digits are twenty bits, which are four digits in base 32.
    """
    code = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(code, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of equal payloads of at least ``least_bytes`` bytes the one with the
    smallest ``page_id`` is a response that holds the payload; the others are
    revisits that refer to it and hold none. NULL html is an empty payload. A
    line break in a URL is escaped. ``page_id`` is unique.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload).alias("_digest"), F.octet_length(payload).alias("_size"))
    large = digests.filter(F.col("_size") >= least_bytes)
    repeated = large.groupBy("_digest").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    revisits = materialize_table(
        large.join(repeated, "_digest").filter("page_id > _first").select("page_id", "_first").distinct(), "revisits"
    )
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    again = F.col("_first").isNotNull()
    body = F.when(again, "").otherwise(payload)

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    record = F.concat(
        F.lit(_MARKER + "1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), payload_digest(payload),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: "), name("_first")), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit(_END), body,
    )
    pages.join(revisits, "page_id", "left").select(record.alias("value")).write.option("lineSep", _END).text(path)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _candidate(piece: bytes) -> tuple | None:
    """How far the next cut lies from this one, the record's fields, and where its payload starts."""
    head = piece.find(b"\r\n\r\n")
    if head < 0 and piece.endswith(b"\r\n\r"):
        # The payload itself starts with a marker, whose cut took the header's last line break.
        head = len(piece) - 3
    if head < 0:
        return None
    fields = {k.lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(piece[:head])}
    length = fields.get(b"content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    return len(_MARKER) + head + 2 * len(_END) + int(length), fields, head + len(_END)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, part, place of the cut counted from the part's first, and the text behind it."""
    place, at = None, 0
    for batch in batches:
        for file, part, value in zip(*(batch.column(c) for c in ("file", "part", "value")), strict=True):
            piece = value.as_py()
            if (file.as_py(), part.as_py()) != place:
                place, at = (file.as_py(), part.as_py()), 0
                if place[1] == 0 and piece.startswith(_MARKER.encode()):
                    # No line break stands before a file's first record.
                    at, piece = len(_MARKER), piece[len(_MARKER) :]
            yield *place, at, piece
            at += len(piece) + len(_CUT)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts of each file part with the end of their record, in offsets from the part's start."""
    names = [c.split()[0] for c in _CANDIDATE.split(",")]

    def finished(rows: list[list]) -> pa.RecordBatch:
        # Ends lie behind their record, so one pass from the back finds where each chain leaves the part.
        leaves: dict[int, int] = {}
        for row in reversed(rows):
            if row[4] is not None:
                row[5] = leaves[row[2]] = leaves.get(row[4], row[4])
        table = dict(zip(names, zip(*rows, strict=True), strict=True))
        kinds = {"string": pa.string(), "long": pa.int64()}
        return pa.record_batch(
            [pa.array(table[n], kinds[c.split()[1]]) for n, c in zip(names, _CANDIDATE.split(","), strict=True)], names=names
        )

    rows: list[list] = []
    for file, part, at, piece in _pieces(batches):
        if rows and rows[0][:2] != [file, part]:
            yield finished(rows)
            rows = []
        # The text before a file's first record belongs to none.
        found = None if part == 0 and at == 0 else _candidate(piece)
        size = len(piece) + len(_CUT)
        if found is None:
            rows.append([file, part, at, size, *[None] * 10])
            continue
        length, fields, head = found
        # A record that ends its file keeps the line break that a cut takes from others.
        missing = length - size
        body = piece[head : len(piece) - 3 - (missing == -1)] if missing in (0, -1) else None
        field = [fields.get(k) for k in (b"warc-record-id", b"warc-type", b"warc-target-uri", b"warc-refers-to")]
        digest = (fields.get(b"warc-payload-digest") or "").removeprefix("sha1:") or None
        whole = [None, None] if body is None else [len(body), _digest(body)]
        rows.append([file, part, at, size, at + length, None, *field, digest, *whole, head])
    if rows:
        yield finished(rows)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The archive's text cut at record markers, with the file part each piece came from."""
    return (
        spark.read.option("lineSep", _CUT).text(path)
        .select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
            F.col("value").cast("binary").alias("value"),
        )
    )


def _on_chain(rows: pd.DataFrame) -> pd.DataFrame:
    """The records of a file part that the chain from its entry runs through."""
    following = dict(zip(rows["offset"], rows["next"], strict=True))
    at, chain = rows["entry"].iloc[0], set()
    while at in following and at not in chain:
        chain.add(at)
        at = following[at]
    return rows.loc[rows["offset"].isin(chain), ["file", "offset"]]


def _reachable(markers: DataFrame) -> DataFrame:
    """``file`` and ``offset`` of the records on the chain from each file's start."""
    hops = markers.filter("exit IS NOT NULL").select("file", "part", "offset", "exit")
    # Only offsets at which some chain enters a part can be a stop on the way.
    ends = hops.select("file", F.col("exit").alias("offset")).distinct()
    stops = materialize_table(
        hops.join(ends, ["file", "offset"], "left_semi").unionByName(hops.filter("offset = -1")).distinct(), "warc-hops"
    )
    jump = stops.select("file", "offset", "exit")
    reached = stops.filter("offset = -1").select("file", "offset")
    known = reached.count()
    while True:
        further = reached.join(jump, ["file", "offset"]).select("file", F.col("exit").alias("offset"))
        reached = materialize_table(
            reached.union(further).distinct().join(stops, ["file", "offset"], "left_semi"), "warc-reached"
        )
        count = reached.count()
        if count == known:
            break
        known = count
        then = jump.select("file", F.col("offset").alias("exit"), F.col("exit").alias("_exit"))
        jump = materialize_table(
            jump.join(then, ["file", "exit"]).select("file", "offset", F.col("_exit").alias("exit")), "warc-jumps"
        )
    entries = reached.join(stops, ["file", "offset"]).select("file", "part", F.col("offset").alias("entry"))
    return (
        markers.filter("next IS NOT NULL").join(entries, ["file", "part"])
        .select("file", "part", "offset", "next", "entry")
        .groupBy("file", "part", "entry").applyInPandas(_on_chain, "file string, offset long")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files under ``path``.

    Returns ``file``, ``offset``, ``length`` (the record's span), ``type``,
    ``record_id``, ``url``, ``refers_to``, ``digest`` (as declared),
    ``payload_bytes`` and ``payload_digest`` (of what the record holds). An
    empty file has no record; what follows a broken record is not read as one.
    """
    pieces = materialize_table(_lines(spark, path).mapInArrow(_candidates, _CANDIDATE), "warc-markers")
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Offsets are those of the cuts: the line break before a record, so a file's first one lies at -1.
    parts = pieces.groupBy("file", "part").agg(F.max(F.col("at") + F.col("size")).alias("_size")).select(
        "file", "part", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - len(_CUT)).alias("_base")
    )
    placed = materialize_table(
        pieces.join(parts, ["file", "part"]).select(
            *[F.col(c) for c in pieces.columns if c not in ("next", "exit")],
            (F.col("at") + F.col("_base")).alias("offset"), (F.col("next") + F.col("_base")).alias("next"),
            (F.col("exit") + F.col("_base")).alias("exit"),
        ),
        "warc-offsets",
    )
    records = placed.join(_reachable(placed.filter("offset >= -1")), ["file", "offset"]).withColumn(
        "length", F.col("next") - F.col("offset")
    )
    kept = ["file", (F.col("offset") + 1).alias("offset"), "length", "type", "record_id", "url", "refers_to", "digest"]
    broken = materialize_table(records.filter("payload_digest IS NULL"), "warc-split-records")
    if broken.isEmpty():
        return records.select(*kept, "payload_bytes", "payload_digest")
    whole = _joined_payloads(spark, path, placed, broken)
    return records.join(whole, ["file", "offset"], "left").select(
        *kept, F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "_digest").alias("payload_digest"),
    )


def _inner_pieces(placed: DataFrame, broken: DataFrame) -> DataFrame:
    """The pieces that each broken record runs through, as ``file``, ``offset`` and ``record``.

    The last start before a piece is carried forward inside a file part, and
    from part to part by one row each.
    """
    record = F.struct(F.col("offset").alias("start"), F.col("next").alias("end"), "head")
    starts = broken.select("file", "offset", record.alias("record"))
    marked = placed.select("file", "part", "offset").join(starts, ["file", "offset"], "left")
    inside = Window.partitionBy("file", "part").orderBy("offset")
    parts = marked.groupBy("file", "part").agg(F.max_by("record", F.when(F.col("record").isNotNull(), F.col("offset"))).alias("_last"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("file", "part", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return (
        marked.withColumn("record", F.last("record", ignorenulls=True).over(inside))
        .join(carried, ["file", "part"])
        .select("file", "offset", F.coalesce("record", "_carried").alias("record"))
        .filter("offset < record.end")
    )


def _joined_payloads(spark: SparkSession, path: str, placed: DataFrame, broken: DataFrame) -> DataFrame:
    """Size and digest of payloads that hold a cut and so lie in several pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, part, at, piece in _pieces(batches):
            yield pa.record_batch([[file], pa.array([part], pa.int64()), pa.array([at], pa.int64()), pa.array([piece], pa.binary())],
                                  names=["file", "part", "at", "value"])

    inside = materialize_table(_inner_pieces(placed, broken), "warc-inner-pieces")
    base = placed.groupBy("file", "part").agg(F.min(F.col("offset") - F.col("at")).alias("_base"))
    text = _lines(spark, path).mapInArrow(cut, "file string, part long, at long, value binary")
    marker = F.lit(_CUT).cast("binary")
    pieces = (
        text.join(base, ["file", "part"]).withColumn("offset", F.col("_base") + F.col("at"))
        .join(inside, ["file", "offset"])
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("offset", F.hex(F.concat(marker, "value")).alias("text")))).alias("_pieces"))
    )
    size = F.col("record.end") - F.col("record.start") - F.col("record.head") - len(_MARKER) - len(_END)
    joined = F.unhex(F.array_join("_pieces.text", ""))
    return pieces.select(
        "file", F.col("record.start").alias("offset"), size.alias("_bytes"),
        payload_digest(F.substring(joined, F.col("record.head") + len(_CUT) + 1, size.cast("int"))).alias("_digest"),
    )
