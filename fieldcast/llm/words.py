"""Array code over record batches of texts: slices of bounded size, and the words in them.

Words are found and hashed for a whole slice at once, from the bytes that Arrow holds, so that no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE, MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
SHINGLE = 5

# Bytes of words: ASCII digits and letters, and every byte of a character outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[128:] = True
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds at most 4,096 rows and ``max_bytes`` of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = int(np.searchsorted(ends, before + max_bytes, side="right"))
            last = min(max(last, first + 1), first + 4096)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts in it (nulls are empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a finaliser with good avalanche)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_POWERS = np.ones((2, 1), U64)


def powers(n: int) -> np.ndarray:
    """Powers of ``BASE`` and of its inverse modulo 2**64, ``n`` of each at least."""
    global _POWERS
    if _POWERS.shape[1] < n:
        steps = np.full((2, max(n, 1 << 21)), 1, U64)
        steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
        _POWERS = np.multiply.accumulate(steps, axis=1)
    return _POWERS


class Words(NamedTuple):
    """The words of a slice in order. ``sums`` are running sums over bytes, for hashes of their parts."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        return mix((self.sums[end] - self.sums[self.start]) * powers(len(self.sums))[1][self.start])


def find_words(data: np.ndarray, starts: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTES[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends in a word and the next begins with one
    opens[cuts] = closes[cuts] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data + U64(1)) * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return Words(np.searchsorted(starts, start, side="right") - 1, start, end, sums)


def shingles(words: Words, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of five words of each text: text, hash and how often it stands there.

    A text of one to four words counts as one run. The hash keeps 52 bits beside the text's number,
    which sorts both with one key.
    """
    h, doc = words.hashes(), words.doc
    factors = [U64(pow(BASE, k, 1 << 64)) for k in range(SHINGLE)]
    many = np.bincount(doc, minlength=n_docs)
    n = max(len(h) - SHINGLE + 1, 0)
    runs = sum((h[k : n + k] * factors[k] for k in range(SHINGLE)), np.zeros(n, U64))
    whole = doc[:n] == doc[SHINGLE - 1 : n + SHINGLE - 1] if n else np.zeros(0, bool)
    short = np.flatnonzero(many[doc] < SHINGLE)
    first = np.concatenate([[0], np.cumsum(many)])[:-1]
    sums = np.zeros(n_docs, U64)
    np.add.at(sums, doc[short], h[short] * np.array(factors, U64)[short - first[doc[short]]])
    few = np.unique(doc[short])
    keys = np.concatenate([mix(runs[whole]), mix(sums[few])]) >> U64(12)
    keys |= np.concatenate([doc[:n][whole], few]).astype(U64) << U64(52)
    keys.sort()
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(at, len(keys)))
    keys = keys[at]
    return (keys >> U64(52)).astype(np.int64), keys & U64((1 << 52) - 1), counts
