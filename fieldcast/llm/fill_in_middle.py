"""Cutting texts into prefix, suffix and middle, so that a model learns to fill in what is missing.

Every byte of a text has a class that says whether a character, a word or a line starts there. A wavelet matrix
over the classes counts any of them before any place in a few steps (rank queries), and the counts of all classes
that start a unit add up to the number of units before a place. Bisection on that number finds the byte where
a cut falls, for all texts of a batch at once.

Which texts are cut, where, and in which order the parts are written follows from a hash of the document's id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fieldcast.llm import tables
from fieldcast.llm.words import slices, text_bytes

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
PLAIN, SUFFIX_FIRST = 10, 20  # percent of texts left whole; of the others, percent that begin with the suffix
UNITS = {"character": 1, "word": 2, "line": 4}  # what starts at a byte; a byte's class is the sum
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

FILLED = StructType([
    StructField("form", StringType()), StructField("n", LongType()), StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()), StructField("output", StringType()),
])
ARROW_FILLED = pa.struct([("form", pa.string()), ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


class WaveletMatrix:
    """A sequence of small numbers that counts each number before any place.

    Each level holds one bit of every number, the highest first, and sorts the numbers by it for the next level.
    Bits are packed into words of 64, with the number of ones before each word.
    """

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (codes >> bit & 1).astype(bool)
            packed = np.zeros((len(codes) // 64 + 1) * 8, np.uint8)
            packed[: -(-len(codes) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(codes) - int(before[-1])))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: int, place: np.ndarray) -> np.ndarray:
        """How often ``code`` stands before each place."""
        first, last = np.zeros(1, np.int64), place
        for bit, words, before, zeros in self.levels:
            ones = [before[p >> 6] + np.bitwise_count(words[p >> 6] & (np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)) for p in (first, last)]
            first, last = (zeros + ones[0], zeros + ones[1]) if code >> bit & 1 else (first - ones[0], last - ones[1])
        return last - first


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte, which units start there. Texts start at ``starts``; the last of these is the end of all."""
    before = np.concatenate([[10], data[:-1]]).astype(np.uint8)[: len(data)]
    before[starts[:-1][starts[:-1] < len(data)]] = 10
    character = data & 0xC0 != 0x80
    return character * UNITS["character"] + (character & ~BLANK[data] & BLANK[before]) * UNITS["word"] + (before == 10) * UNITS["line"]


class UnitIndex:
    """Finds the places of units in the texts of a batch."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.matrix = WaveletMatrix(byte_classes(data, starts).astype(np.uint8), 3)

    def count(self, unit: str, place: np.ndarray) -> np.ndarray:
        """Units that start before each place."""
        return sum(self.matrix.rank(code, place) for code in range(8) if code & UNITS[unit])

    def cut(self, unit: str, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The last place of each text from ``start`` to ``end`` before which ``k`` of its units start, found by bisection."""
        most = self.count(unit, start) + k
        low, high = start.copy(), end.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.count(unit, middle) <= most
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def draws(doc_id: int | None, seed: int) -> np.ndarray:
    """Four numbers below 2**32 that a document's id decides."""
    return np.frombuffer(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16], ">u4").astype(np.int64)


def fill_in_middle(docs: DataFrame, unit: str = "character", plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST, seed: int = 1) -> DataFrame:
    """Adds ``filled``: (form, n, prefix_chars, middle_chars, output).

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty. ``n`` is the number of units, and cuts fall
    before a ``unit``: a character (code point), a word or a line. The output is ``<P>prefix<S>suffix<M>middle``
    (form ``psm``), ``<S>suffix<P>prefix<M>middle`` (``spm``), or the text as it is (``plain``, with null lengths): for
    a share of ``plain`` percent, and for texts that are empty or hold one of the marks. ``restored`` undoes it.
    Rows with the same id are cut by the same numbers. Other columns stay; one called ``filled`` is replaced.
    """
    keep = docs.drop("filled")
    names = keep.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = (mark.encode() for mark in MARKS)
        for batch in slices(batches):
            data, starts = text_bytes(batch.column("text"))
            index = UnitIndex(data, starts)
            start, end = starts[:-1], starts[1:]
            n = index.count(unit, end) - index.count(unit, start)
            drawn = np.array([draws(i, seed) for i in batch.column("doc_id").to_pylist()]).reshape(-1, 4)
            cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
            first, second = (index.cut(unit, start, end, cuts[:, k]) for k in (0, 1))
            chars = [index.count("character", place) for place in (start, first, second)]
            rows, data = [], data.tobytes()
            for i, (a, b, c, d) in enumerate(zip(start, first, second, end)):
                text = data[a:d]
                if not text or p in text or s in text or m in text or drawn[i, 2] % 100 >= 100 - plain:
                    rows.append(("plain", int(n[i]), None, None, text.decode()))
                    continue
                suffix_leads = drawn[i, 3] % 100 < suffix_first
                parts = [s, data[c:d], p, data[a:b], m, data[b:c]] if suffix_leads else [p, data[a:b], s, data[c:d], m, data[b:c]]
                lengths = int(chars[1][i] - chars[0][i]), int(chars[2][i] - chars[1][i])
                rows.append(("spm" if suffix_leads else "psm", int(n[i]), *lengths, b"".join(parts).decode()))
            filled = pa.array([dict(zip(FILLED.names, row)) for row in rows], ARROW_FILLED)
            yield pa.RecordBatch.from_arrays([*batch.columns, filled], [*names, "filled"])

    return keep.mapInArrow(run, StructType([*keep.schema, StructField("filled", FILLED)]))


def restored(form: Column, output: Column) -> Column:
    """The text that an output was made from."""
    part = lambda i: F.element_at(F.split(output, "|".join(MARKS), -1), i)
    return F.when(form == "psm", F.concat(part(2), part(4), part(3))).when(form == "spm", F.concat(part(3), part(4), part(2))).otherwise(output)


def filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and written, with digests of the output and of the text rebuilt from it."""
    done = fill_in_middle(tables.documents(spark, folder).select("doc_id", "text")).select("doc_id", "filled.*")
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
