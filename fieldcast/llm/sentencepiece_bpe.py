"""Exact SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

A sequence of pieces is the merge encoding of a text exactly if every two neighbours are: merging
the characters of both must give the same two pieces again. So the encoder takes the longest piece
at each place, found with an Aho-Corasick automaton, checks it against the piece before, falls back
to shorter pieces and then to earlier places, and marks places from which no way leads on, so that
none is tried twice. The time stays near linear in the length of the text.

Spaces stand only at the start of pieces in such models, so a text splits into spaces with the word
after them, and each word is encoded once per Python worker as long as it is remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from fieldcast.llm import tables
from fieldcast.llm.words import slices

SPACE = "▁"  # how pieces write a space
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORDS_AND_MARKS = re.compile(f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{SPACE}{LETTERS}]+|{SPACE}+")
MIXED = re.compile(f"[{LETTERS}][^{LETTERS}]|[^{SPACE}{LETTERS}][{LETTERS}]")
MODEL = "piece_bpe_32k.model"
KNOWN_WORDS, LONGEST_KNOWN = 1_000_000, 64


class Vocabulary:
    """The pieces of a merge-type model, with what encoding and decoding look up in them."""

    def __init__(self, pieces: list[str], scores: list[float], kinds: list[str]):
        """``kinds``: ``text``, ``byte``, ``control`` or ``unknown`` for each piece."""
        self.ids = {p: i for i, (p, kind) in enumerate(zip(pieces, kinds)) if kind == "text"}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the model has pieces with a space inside; words can't be encoded one by one")
        # Where no piece holds a letter beside another character, "word," splits further into "word" and ",".
        self.units = WORDS if any(map(MIXED.search, self.ids)) else WORDS_AND_MARKS
        self.scores = scores
        pack = lambda i: i.to_bytes(4, "little")
        self.packed = {p: pack(i) for p, i in self.ids.items()}
        self.bytes = [pack(kinds.index("unknown"))] * 256
        self.written = [b""] * len(pieces)
        for i, (piece, kind) in enumerate(zip(pieces, kinds)):
            if kind == "byte":
                self.bytes[int(piece[3:5], 16)] = pack(i)
                self.written[i] = bytes([int(piece[3:5], 16)])
            elif kind != "control":
                self.written[i] = " ⁇ ".encode() if kind == "unknown" else piece.replace(SPACE, " ").encode()
        self.begin, self.end = pack(pieces.index("<s>")), pack(pieces.index("</s>"))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None) for p in self.ids}
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> tuple[list[str], list[float], list[str]]:
        """What the constructor takes, from a model file; plain lists, to be sent to the tasks."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        kind = lambda i: "byte" if model.is_byte(i) else "control" if model.is_control(i) else "unknown" if model.is_unknown(i) else "text"
        return [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], [kind(i) for i in ids]

    def merged(self, text: str) -> list[str]:
        """Merges the characters of a short text, always the best pair first, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fit(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``: merging both anew gives the same two pieces."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= KNOWN_WORDS:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(left + right) == [left, right]
        return known

    def longest(self, text: str, at: int) -> str:
        """The longest piece that starts at a place; a character outside the vocabulary stands alone."""
        for last, piece in self.automaton.iter_long(text, at):
            return piece if last - len(piece) + 1 == at else text[at]
        return text[at]

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``."""
        fits, shorter = self.fits, self.shorter
        longest = [piece for _, piece in self.automaton.iter_long(text)]
        if all(map(fits.get, pairwise(longest))) and sum(map(len, longest)) == len(text):
            return longest  # no step back is needed
        failed = bytearray(len(text) + 1)
        found = [""]
        at, piece = 0, self.longest(text, 0)
        while True:
            before = found[-1]
            while piece:
                fit = not failed[at + len(piece)] and (not before or fits.get((before, piece)))
                if fit or fit is None and self.fit(before, piece):
                    break
                piece = shorter.get(piece)
            if piece:
                found.append(piece)
                at += len(piece)
                if at == len(text):
                    return found[1:]
                piece = self.longest(text, at)
            else:
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)

    def bytewise(self, char: str) -> bytes:
        return b"".join(self.bytes[b] for b in char.encode())

    def encode_word(self, word: str) -> bytes:
        packed = b"".join([self.packed.get(piece) or self.bytewise(piece) for piece in self.split(word)])
        if len(word) <= LONGEST_KNOWN:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` with begin and end ids, as packed little-endian unsigned 32-bit integers."""
        units = self.units.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known = self.known.get
        return b"".join([self.begin, *[known(u) or self.encode_word(u) for u in units], self.end])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids. Bytes that form no character become U+FFFD, one for each."""
        written = b"".join(map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        try:
            text = written.decode()
        except UnicodeDecodeError:
            text = written.decode(errors="surrogateescape")
            text = re.sub("[\udc80-\udcff]", "�", text)
        return text.removeprefix(" ")


_LOADED: dict[str, Vocabulary] = {}  # kept by a Python worker from task to task


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Adds ``ids`` (packed little-endian unsigned 32-bit integers) and ``decoded`` (their text again).

    Both get begin and end ids. A null text counts as empty. Other columns stay; columns of these two names
    are replaced. The model is read where this is called and sent to the tasks.
    """
    model = Vocabulary.load(model_path)
    key = hashlib.sha256(repr(model).encode()).hexdigest()
    keep = docs.drop("ids", "decoded")
    names = keep.columns
    schema = StructType([*keep.schema, StructField("ids", BinaryType()), StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _LOADED.get(key) or _LOADED.setdefault(key, Vocabulary(*model))
        for batch in slices(batches, text):
            ids = [vocabulary.encode(t.as_py() or "") for t in batch.column(text)]
            decoded = [vocabulary.decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], [*names, "ids", "decoded"])

    return keep.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    ``tokenizers`` is the folder of the model file, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    done = encode_texts(tables.documents(spark, folder).select("doc_id", "text"), path)
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
