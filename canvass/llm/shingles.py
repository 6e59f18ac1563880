"""Word shingles of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words of each text.

    A-Z count as a-z. A text with fewer words has its whole sequence as one
    shingle; a text without words (or NULL) has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), "uint64", len(distinct))
    codes = coded.indices.to_numpy()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
    # Leading and trailing white space leave empty parts, which are no words.
    blank = np.array([w == "" for w in distinct] + [False])[codes]
    starts = starts.astype("int64") - np.concatenate([[0], np.cumsum(blank)])[starts.astype("int64")]
    flat = hashes[codes[~blank]] if len(distinct) else np.empty(0, "uint64")
    with np.errstate(over="ignore"):
        runs = np.zeros(max(0, len(flat) - words + 1), "uint64")
        for k in range(words):
            runs = (runs ^ flat[k : k + len(runs)]) * _MIX
            runs ^= runs >> np.uint64(29)
        for first, last in zip(starts[:-1], starts[1:], strict=True):
            if last - first >= words:
                yield np.unique(runs[first : last - words + 1])
            elif last > first:
                yield np.array([xxhash.xxh64_intdigest(flat[first:last].tobytes(), seed=1)], "uint64")
            else:
                yield np.empty(0, "uint64")
