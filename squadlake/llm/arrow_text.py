"""Words of whole Arrow columns of texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 12_000_000


def arrow_words(texts: pa.Array, lower: Callable[[pa.Array], pa.Array] = pc.ascii_lower) -> tuple[pa.Array, np.ndarray]:
    """All words, lower-cased (A-Z only by default), one text after the other, and where each text begins among them."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words, offsets = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    # White space at either end of a text leaves an empty word.
    filled = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    # Lower-casing comes last: Arrow's function misreads arrays that are slices of others.
    return lower(words.filter(pa.array(filled))), np.concatenate([[0], np.cumsum(filled)])[offsets.astype(np.int64)]


def batch_parts(texts: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Rows of a batch in parts of limited size; a long text makes a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + part_bytes, "right")))
        yield at, texts.slice(at, to - at)
        at = to
