"""Words of text batches as integer codes over a batch's own dictionary.

Arrow splits and encodes a whole batch at once, so per-word Python work is done
once for each distinct word instead of once for each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text and rows handled at once; they bound a task's memory whatever the rows per batch.
SLICE_BYTES = 8 << 20
SLICE_ROWS = 1 << 15


class Words(NamedTuple):
    """Row ``i`` has the codes ``codes[starts[i]:starts[i + 1]]``, each an index into ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``limit`` bytes of text each (a longer row stands alone)."""
    ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, done + limit, side="right"))))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> Words:
    r"""Words ``[^\x20\x09-\x0D]+`` of each text; NULL has none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    encoded = flat.dictionary_encode()
    codes, vocabulary = encoded.indices.to_numpy(), encoded.dictionary
    empty = pc.index(vocabulary, "").as_py()  # white space at a text's ends leaves empty words
    if empty >= 0:
        kept = codes != empty
        before = np.concatenate(([0], np.cumsum(kept)))
        codes, offsets = codes[kept], before[offsets]
        codes = codes - (codes > empty)
        vocabulary = pa.concat_arrays([vocabulary[:empty], vocabulary[empty + 1 :]])
    return Words(codes, offsets.astype(np.int64), vocabulary)


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's range; 0 for empty rows."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[starts[1:]] - total[starts[:-1]]


def hash_strings(values: pa.Array) -> np.ndarray:
    """Stable 64-bit hashes of strings."""
    from pandas.util import hash_array

    return hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spread(flat: np.ndarray, first: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``flat[first[c]:first[c] + sizes[c]]`` for every code; also where each begins, and the end."""
    counts = sizes[codes]
    ends = np.concatenate(([0], np.cumsum(counts)))
    return flat[np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], counts)], ends
