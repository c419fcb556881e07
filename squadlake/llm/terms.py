"""Terms of texts: runs of kept characters, with A-Z lower-cased and every other ASCII character a gap."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from squadlake.llm.arrow_text import arrow_words


def _bytes_as_terms(kept: str) -> bytes:
    """What each byte becomes: itself if it is kept or part of a character outside ASCII, else a space."""
    return bytes(ord(chr(b).lower()) if b < 128 and chr(b) in kept else b if b > 127 else 32 for b in range(256))


LETTERS = _bytes_as_terms(string.ascii_letters)
LETTERS_AND_DIGITS = _bytes_as_terms(string.ascii_letters + string.digits)


def arrow_terms(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """All terms, one text after the other, and where each text begins among them; NULL texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    own = bytes(memoryview(data)[ends[0] : ends[-1]]) if data is not None else b""
    buffers = [None, pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(own.translate(table))]
    return arrow_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers), lambda terms: terms)
