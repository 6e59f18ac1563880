"""Byte-pair encoding through a table of distinct words.

Most words of a corpus are repeats. Texts are cut at white space in blocks of
documents; a block keeps its texts as numbers into its own list of distinct
words. The words of all blocks are dealt by word, so that a task sees every
use of a word and encodes it once. Ids return to their block, where they take
the word's positions. Decoding looks each id up in the table of pieces.

This holds for tokenizers that drop white space and never join across it, whose
decoder puts a blank between pieces; others are refused.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes of text in a block at most, unless one document is longer.
_BLOCK_BYTES = 4 * 1024 * 1024
_DECODED_AT_ONCE = 250


def load_tokenizer(path: str) -> str:
    """The tokenizer file's content, which jobs carry to their tasks.

    Raises:
        ValueError: the tokenizer doesn't work word by word.
    """
    with open(path, encoding="utf-8") as file:
        content = file.read()
    tokenizer = _tokenizer(content)
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in ("One  two.\n", "One", "two.")]
    if ids[0] != ids[1] + ids[2] or tokenizer.decoder is not None:
        raise ValueError(f"{path!r} does not encode and decode word by word")
    return content


def _tokenizer(content: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes; bytes of equal weight lie together, which packs better."""
    planes = numbers.astype("int32").view("uint8").reshape(-1, 4).T
    return zstandard.compress(planes.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), "uint8").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("int32").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple]:
    """Number, document ids, words per document, word codes, distinct words and their parts.

    Distinct words are in the order of their part, and codes count in that order.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = [*np.flatnonzero(np.diff(size // _BLOCK_BYTES, prepend=-1)).tolist(), len(size)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            ids = batch.column("doc_id").slice(first, last - first)
            split = pc.ascii_split_whitespace(texts.slice(first, last - first))
            lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
            coded = split.flatten().dictionary_encode()
            part = pa.array([xxhash.xxh32_intdigest(word) % parts for word in coded.dictionary.to_pylist()], pa.int32())
            words = pa.table({"part": part, "word": coded.dictionary})
            order = pc.sort_indices(words, sort_keys=[("part", "ascending"), ("word", "ascending")]).to_numpy()
            rank = np.empty(len(order), "int32")
            rank[order] = np.arange(len(order), dtype="int32")
            codes = rank[coded.indices.to_numpy()] if len(order) else np.empty(0, "int32")
            words = words.take(pa.array(order))
            del split, coded
            number = xxhash.xxh64_intdigest(ids.to_numpy(zero_copy_only=False).tobytes() + codes.tobytes()) >> 1
            yield number, ids, lengths, codes, words["word"].to_pylist(), words["part"].to_numpy()
        pa.default_memory_pool().release_unused()


def _block_words(parts: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, _, _, words, part in _blocks(batches, parts):
            firsts = np.flatnonzero(np.diff(part, prepend=-1))
            lasts = [*firsts[1:].tolist(), len(words)]
            # No word holds a line feed.
            packed = [
                zstandard.compress("\n".join(words[a:b]).encode()) for a, b in zip(firsts.tolist(), lasts, strict=True)
            ]
            yield pa.record_batch(
                [pa.array(np.full(len(firsts), number, "int64")), pa.array(part[firsts], pa.int32()), pa.array(packed, pa.binary())],
                names=["block", "part", "words"],
            )

    return cut


def _block_texts(parts: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, lengths, codes, words, _ in _blocks(batches, parts):
            yield pa.record_batch(
                [
                    pa.array([number]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([_pack(lengths)]),
                    pa.array([_pack(codes)]), pa.array([len(words)], pa.int64()),
                ],
                names=["block", "doc_ids", "lengths", "codes", "distinct"],
            )

    return cut


def _encode_words(content: str):
    """Ids of packed words; rows come in the order of ``part``, which holds every use of its words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs the tasks side by side; threads of their own would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(content)
        known: dict[str, list[int]] = {}
        current = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != current:
                    current, known = row["part"], {}
                words = zstandard.decompress(row["words"]).decode().split("\n")
                fresh = [word for word in words if word not in known]
                found = tokenizer.encode_batch_fast(fresh, add_special_tokens=False)
                known.update(zip(fresh, (f.ids for f in found), strict=True))
                ids = [known[word] for word in words]
                counts = np.fromiter(map(len, ids), "int32", len(ids))
                flat = np.fromiter(chain.from_iterable(ids), "int32", int(counts.sum()))
                yield pa.record_batch(
                    [pa.array([row["block"]]), pa.array([current], pa.int32()), pa.array([_pack(counts)]), pa.array([_pack(flat)])],
                    names=["block", "part", "counts", "ids"],
                )

    return encode


def _place(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of a block's words at their positions."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    # Equal blocks, as repeated rows make them, bring equal words more than once.
    packed = {row["part"]: row for row in words.to_pylist()}
    rows = [packed[part] for part in sorted(packed)]
    empty = np.empty(0, "int32")
    counts = np.concatenate([empty, *(_unpack(row["counts"]) for row in rows)])
    ids = np.concatenate([empty, *(_unpack(row["ids"]) for row in rows)])
    table = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype("int32")), pa.array(ids))
    out = []
    for row in texts.to_pylist():
        if row["distinct"] != len(counts):
            raise RuntimeError("the documents changed while they were encoded; store them first")
        codes, lengths = _unpack(row["codes"]), _unpack(row["lengths"])
        at = np.concatenate([[0], np.cumsum(counts[codes], dtype="int64")])
        starts = at[np.concatenate([[0], np.cumsum(lengths)])].astype("int32")
        placed = pa.ListArray.from_arrays(pa.array(starts), table.take(pa.array(codes)).flatten())
        out.append(pa.table([pa.array(row["doc_ids"], pa.int64()), placed], schema=schema))
    return pa.concat_tables(out) if out else schema.empty_table()


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of each document, as the tokenizer gives for its whole text.

    ``docs`` is read twice and must give the same rows in the same order, as
    stored tables do; a change in between fails the job. NULL counts as empty
    text, which has no ids. Special tokens are recognised in the text and never
    added. ``tokenizer`` comes from ``load_tokenizer``.
    """
    texts = docs.select("doc_id", "text")
    # Words are dealt in more parts than a shuffle has, so that parts stay small and even.
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = (
        texts.mapInArrow(_block_words(parts), "block long, part int, words binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_encode_words(tokenizer), "block long, part int, counts binary, ids binary")
    )
    blocks = texts.mapInArrow(
        _block_texts(parts), "block long, doc_ids array<long>, lengths binary, codes binary, distinct long"
    )
    return (
        blocks.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(_place, "doc_id long, ids array<int>")
    )


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer decodes from ``ids``.

    The table from id to piece is as large as the vocabulary and travels to
    every task. Special tokens stay in the text.
    """

    model = _tokenizer(tokenizer)
    table = [model.id_to_token(i) or "" for i in range(model.get_vocab_size())]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(table, pa.large_string())
        for batch in batches:
            for start in range(0, len(batch), _DECODED_AT_ONCE):
                part = batch.slice(start, _DECODED_AT_ONCE)
                ids = part.column("ids")
                starts = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
                spelled = pa.ListArray.from_arrays(pa.array(starts.astype("int32")), pieces.take(ids.flatten()))
                text = pc.binary_join(spelled, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.record_batch([part.column("doc_id"), ids, text], names=["doc_id", "ids", "decoded"])
            pa.default_memory_pool().release_unused()

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")
