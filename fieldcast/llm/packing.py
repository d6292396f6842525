"""Packing tokenised documents into as few sequences of fixed length as possible.

Sum-of-squares packing: each document goes where the squared numbers of open sequences for each residual gap add up
to the least afterwards. That keeps gaps of all sizes in stock, so that later documents find one they fill. Only lengths matter for this,
so it works on their histogram, which has one number for each possible length however many documents there are.

In a large corpus every length occurs often. Then one packed sequence stands for many of the same lengths, and only
what is left over is packed one by one: the work grows with the square root of the number of documents. Documents find
their place by their number among those of the same length; no sequence is put together in one place.
"""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldcast.llm import tables
from fieldcast.llm.words import slices

TOKENIZER = "byte_bpe_50k.json"
CAPACITY, END = 2048, 0  # tokens of a sequence, and the id that ends each document
ONE_BY_ONE = 200_000  # pieces that are packed one by one before packed sequences stand for several

# How byte-level vocabularies split texts before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "part int, nth long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def byte_signs() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable ones as they are, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Ids of a byte-level BPE tokenizer file. A text too irregular for the quick encoder goes through the tokenizer itself."""

    def __init__(self, description: str):
        self.exact = Tokenizer.from_str(description)
        special = {token.content: i for i, token in self.exact.get_added_tokens_decoder().items()}
        signs = byte_signs()
        ranks = {bytes(signs[c] for c in piece): i for piece, i in self.exact.get_vocab().items() if piece not in special}
        self.quick = tiktoken.Encoding("quick", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        try:
            return self.quick.encode(text, allowed_special="all")
        except ValueError:  # very long runs of white space
            return self.exact.encode(text, add_special_tokens=False).ids


_LOADED: dict[str, Encoder] = {}  # kept by a Python worker from task to task


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The ids of every document, ended by id 0, in pieces of ``capacity`` tokens; only the first may be shorter.

    ``ids`` are packed little-endian unsigned 32-bit integers, ``ids_crc32`` is their checksum. ``part`` and ``nth`` number
    the pieces of each length within a task. ``docs`` has ``doc_id`` and ``text``; a null text counts as empty.
    ``tokenizer`` is the text of the tokenizer file.
    """
    key = hashlib.sha256(tokenizer.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _LOADED.get(key) or _LOADED.setdefault(key, Encoder(tokenizer))
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encoder.encode(text.as_py() or ""), END], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    packed = ids[start:end].tobytes()
                    rows.append((part, int(seen[end - start]), doc_id, piece, start, end - start, zlib.crc32(packed), packed))
                    seen[end - start] += 1
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["part", "nth", "doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def place_lengths(lengths: np.ndarray, capacity: int, spare: bool) -> tuple[np.ndarray, np.ndarray]:
    """A sequence and an offset for each length, in the order given.

    ``stock[g]`` is the number of open sequences with a gap of ``g``. Moving one from gap ``g`` to ``g - length`` changes
    the sum of squares by ``2 * (stock[g - length] - stock[g] + 1)``; full sequences don't count. With ``spare``, a new
    sequence is opened whenever that adds less; otherwise only if no gap is large enough.
    """
    stock = np.zeros(capacity + 1, np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n = 0
    for i, length in enumerate(lengths.tolist()):
        gap = capacity
        gaps = stock[length:capacity]
        if len(gaps) and gaps.any():
            change = np.where(gaps > 0, 2 * (stock[: capacity - length] - gaps + 1), np.iinfo(np.int64).max)
            if gaps[0]:
                change[0] = 1 - 2 * gaps[0]
            best = int(change.argmin())
            if not spare or change[best] <= 2 * stock[capacity - length] + 1:
                gap = best + length
        if gap < capacity:
            sequence[i] = open_with[gap].pop()
            stock[gap] -= 1
        else:
            sequence[i], n = n, n + 1
        offset[i] = capacity - gap
        if gap > length:
            stock[gap - length] += 1
            open_with[gap - length].append(int(sequence[i]))
    return sequence, offset


def packed_slots(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[int, pa.Table]:
    """Places for all pieces, from the number of pieces of each length.

    Returns how many sequences alike a packed one stands for at most (``copies``), and the table of slots: ``length``, ``slot``,
    ``first_sequence``, ``offset``. The first ``count // copies`` slots of a length take ``copies`` pieces each, in sequences that follow
    one another; later ones take one. Longest first and any order are both tried; the one with fewer sequences stays.
    """
    total = sum(counts.values())
    copies = 1 + min(total // ONE_BY_ONE, math.isqrt(total // 1000))
    length = np.array(sorted(counts, reverse=True), np.int64)
    count = np.array([counts[l] for l in length.tolist()], np.int64)
    best = None
    for spare in (False, True):
        parts, n = [], 0
        for times, many in ((copies, count // copies), (1, count % copies)):
            lengths = np.repeat(length, many)
            before = np.cumsum(many) - many - (0 if times == copies else count // copies)
            slot = np.arange(len(lengths)) - np.repeat(before, many)
            order = np.random.default_rng(0).permutation(len(lengths)) if spare else np.arange(len(lengths))
            sequence, offset = place_lengths(lengths[order], capacity, spare)
            parts.append((lengths[order], slot[order], n + sequence * times, offset))
            n += (int(sequence.max()) + 1) * times if len(sequence) else 0
            if copies == 1:
                break
        if best is None or n < best[0]:
            best = n, parts
    columns = [np.concatenate(column) for column in zip(*best[1])]
    return copies, pa.table(dict(zip(["length", "slot", "first_sequence", "offset"], columns)))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset.

    ``docs`` has ``doc_id`` and ``text``; every row is packed, also repeated ones and those without text (one end id). Sequences have at
    most ``capacity`` tokens and no gaps. The tokenizer file is read where this is called.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        pieces = tables.stored(tokenised_pieces(docs, file.read(), capacity), "packed_pieces")
    by_part = tables.stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece_lengths")
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row for each length
    if not counts:
        return pieces.drop("part", "nth").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    copies, slots = packed_slots(counts, capacity)
    own = Window.partitionBy("length")
    before = F.coalesce(F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = by_part.select("part", "length", before.alias("before"), F.floor(F.sum("n").over(own) / copies).alias("shared"))
    number = F.col("before") + F.col("nth")
    alike = number < F.col("shared") * copies
    numbered = pieces.join(first, ["part", "length"]).withColumns({
        "slot": F.when(alike, F.floor(number / copies)).otherwise(F.col("shared") + number - F.col("shared") * copies),
        "copy": F.when(alike, number % copies).otherwise(0),
    })
    placed = numbered.join(tables.stored(docs.sparkSession.createDataFrame(slots), "packing_slots"), ["length", "slot"])
    return placed.select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32", (F.col("first_sequence") + F.col("copy")).alias("sequence_id"), "offset"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence: ``sequence_id`` and ``ids``. A group holds one sequence, which has a fixed size."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens.

    ``tokenizers`` is the folder of the tokenizer file, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(tables.documents(spark, folder), path).drop("ids")
