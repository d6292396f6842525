"""Packing, cutting and whitening against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldcast.llm import fill_in_middle, packing, whitening

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def texts() -> list[str | None]:
    rng = random.Random(3)
    pieces = ["a", "word", " ", "  ", "\n", "é", "執", "🙂", "<P>", "<S", "<M>", "don't", "<|endoftext|>", "\t", "x1y2"]
    some = ["".join(rng.choices(pieces[: rng.choice([8, 8, 8, 15])], k=rng.randint(0, 40))) for _ in range(300)]
    return [*some, *some[:40], None, "", "\n", "one two " * 30_000, " " * 1_500_000, "é" * 50_000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("packing"))
    rows = [(i, t, None, None, None) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], EMBEDDINGS).write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.mark.parametrize("query", [packing.packed_documents, fill_in_middle.filled_documents, whitening.whitened_embeddings])
def test_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []


# ---- packing ------------------------------------------------------------------------------


def test_pieces_hold_the_ids_of_the_library(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rows = defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        rows[r.doc_id].append(r)
    assert len(rows) == len(texts())
    for i, text in enumerate(texts()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = sorted(rows[i], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts))) and sum(r.length for r in parts) == len(ids)
        assert all(r.length == 2048 for r in parts[1:])
        assert [r.start for r in parts] == [sum(r.length for r in parts[:k]) for k in range(len(parts))]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in parts)


def check_sequences(rows: list, capacity: int) -> int:
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append((r.offset, r.length))
    for parts in found.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(found)


def test_sequences_have_no_gaps(spark, folder):
    rows = packing.packed_documents(spark, folder).collect()
    assert check_sequences(rows, 2048) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_sequences_hold_their_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    docs = spark.createDataFrame([(1, "one two three", "x"), (1, "one two three", "y"), (None, None, "z"), (2, "four", "z")], "doc_id long, text string, offset string")
    packed = packing.pack_documents(docs, path, 4)
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    rows = packed.collect()
    assert len(rows) == 4 and check_sequences(rows, 4) == len(whole) == 3
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == np.frombuffer(r.ids, "<u4").tolist() for r in rows)


@pytest.mark.parametrize("one_by_one", [200_000, 300])
def test_slots_take_each_piece_once(monkeypatch, one_by_one):
    # With a low limit, one packed sequence stands for several.
    monkeypatch.setattr(packing, "ONE_BY_ONE", one_by_one)
    rng = random.Random(1)
    counts = {length: rng.randint(1, 400) for length in range(1, 65)}
    copies, slots = packing.packed_slots(counts, 64)
    assert (copies > 1) == (one_by_one == 300)
    taken, parts = defaultdict(int), defaultdict(list)
    for row in slots.to_pylist():
        many = copies if row["slot"] < counts[row["length"]] // copies else 1
        taken[row["length"]] += many
        for k in range(many):
            parts[row["first_sequence"] + k].append((row["offset"], row["length"]))
    assert taken == counts
    for placed in parts.values():
        ends = [0, *[offset + length for offset, length in sorted(placed)]]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    least = -(-sum(length * n for length, n in counts.items()) // 64)
    assert len(parts) <= 1.02 * least


def test_each_length_goes_where_squares_are_smallest():
    rng = random.Random(2)
    lengths = [rng.randint(1, 12) for _ in range(300)]
    sequence, _ = packing.place_lengths(np.array(lengths), 12, True)
    gaps: dict[int, int] = {}
    squares = lambda: sum(list(gaps.values()).count(g) ** 2 for g in set(gaps.values()) if g)
    for length, chosen in zip(lengths, sequence.tolist()):
        sums = {}
        for s in [s for s, gap in gaps.items() if gap >= length] + [len(gaps)]:
            before = gaps.get(s)
            gaps[s] = (12 if before is None else before) - length
            sums[s] = squares()
            if before is None:
                del gaps[s]
            else:
                gaps[s] = before
        assert sums[chosen] == min(sums.values())
        gaps[chosen] = gaps.get(chosen, 12) - length


# ---- fill in the middle -------------------------------------------------------------------


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_cut_documents(spark, folder):
    rows = fill_in_middle.filled_documents(spark, folder).collect()
    assert len(rows) == len(texts()) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts()[r.doc_id] or ""
        h = [int(sha(f"1:{r.doc_id}")[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        assert r.n == len(text) and r.restored_sha256 == sha(text)
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = "plain", None, None, sha(text)
        elif h[3] % 100 < 20:
            expected = "spm", a, b - a, sha(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            expected = "psm", a, b - a, sha(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == expected


@pytest.mark.parametrize("unit, pattern", [("word", r"(?<![^ \t\n\v\f\r])[^ \t\n\v\f\r]"), ("line", r"(?<![^\n])[\s\S]")])
def test_cuts_fall_before_words_or_lines(spark, unit, pattern):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts()[:340])], "doc_id long, text string")
    for r in fill_in_middle.fill_in_middle(docs, unit, plain=0).collect():
        text = r.text or ""
        starts = [m.start() for m in re.finditer(pattern, text)]
        assert r.filled.n == len(starts)
        if r.filled.form != "plain":
            places = [*starts, len(text)]
            cuts = sorted(int(x) % (len(starts) + 1) for x in fill_in_middle.draws(r.doc_id, 1)[:2])
            assert (r.filled.prefix_chars, r.filled.middle_chars) == (places[cuts[0]], places[cuts[1]] - places[cuts[0]])


def test_clashing_columns_stay(spark):
    docs = spark.createDataFrame([(None, "some text", 1, "old"), (None, None, 2, "old")], "doc_id long, text string, n int, filled string")
    rows = fill_in_middle.fill_in_middle(docs).collect()
    assert [(r.text, r.n) for r in rows] == [("some text", 1), (None, 2)] and rows[1].filled.form == "plain"


def test_ranks_equal_counts():
    rng = np.random.default_rng(0)
    for n in (0, 1, 63, 64, 65, 500):
        codes = rng.integers(0, 8, n).astype(np.uint8)
        matrix = fill_in_middle.WaveletMatrix(codes, 3)
        for code in range(8):
            assert matrix.rank(code, np.arange(n + 1)).tolist() == [int((codes[:k] == code).sum()) for k in range(n + 1)]


# ---- whitening ----------------------------------------------------------------------------


def exact_polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients by Faddeev and LeVerrier, in fractions."""
    d = len(matrix)
    a = [[Fraction(x) for x in row] for row in matrix]
    m, found = [[Fraction(0)] * d for _ in range(d)], [Fraction(1)]
    for k in range(1, d + 1):
        m = [[sum(a[i][l] * m[l][j] for l in range(d)) + (found[-1] if i == j else 0) for j in range(d)] for i in range(d)]
        found.append(-sum(a[i][l] * m[l][i] for i in range(d) for l in range(d)) / k)
    return [int(c) for c in reversed(found)]


def test_polynomial_equals_fractions(spark):
    rng = np.random.default_rng(5)
    for rank in (7, 3):
        x = rng.integers(-999, 999, (7, rank)).astype(object)
        matrix = x @ x.T
        assert whitening.characteristic_polynomial(spark, matrix) == exact_polynomial(matrix.tolist())


def test_roots_that_repeat_or_almost_do():
    coefficients = np.polynomial.polynomial.polyfromroots([0, 5, 5, 8, 1000]).astype(int).tolist()
    roots, places = whitening.largest_roots(coefficients, 9, 2000)
    assert [root / 2**places for root in roots] == [1000, 8, 5, 5]
    close = [10**12 * (10**12 + 1), -(2 * 10**12 + 1), 1]
    assert [root >> places for roots, places in [whitening.largest_roots(close, 2, 3 * 10**12)] for root in roots] == [10**12 + 1, 10**12]


def test_whitened_rows(spark, tmp_path):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(500, 12)) * np.linspace(0.02, 0.4, 12)) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(900, None, 0), (901, [None] * 12, 0), (902, [float("nan")] * 12, 0), (903, [float("inf")] * 12, 0)]
    spark.createDataFrame([*rows, rows[3], *odd], EMBEDDINGS).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 501 * 8
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in v] for _, v, _ in [*rows, rows[3]]])
    e, v = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ v[:, ::-1][:, :8] / np.sqrt(e[::-1][:8])
    got = {(r.vec_id, r.component): r for r in found}
    for k in range(8):
        column = np.array([got[i, k + 1].whitened for i, _, _ in rows])
        assert np.allclose(column, expected[:500, k], atol=1e-9) or np.allclose(-column, expected[:500, k], atol=1e-9)
        assert got[0, k + 1].explained == pytest.approx(e[::-1][k] / e.sum(), rel=1e-9)
    assert all(r.deviation == int(((501 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum()) and r.n == 501 for r in found)
    assert 0 <= found[0].identity_error < 1e-9


def test_equal_variances_and_lost_dimensions(spark):
    # Four vectors that spread equally in two directions and not at all in the third; one is shorter.
    table = spark.createDataFrame([(i, v, "kept") for i, v in enumerate([[3, 0, 0], [-3, 0, 0], [0, 3, 0], [0, -3]])], "vec_id long, vector array<long>, whitened string")
    fit = whitening.fit_whitening(table)
    assert fit.variances.tolist() == [4.5, 4.5] and np.allclose(fit.directions @ fit.directions.T, np.eye(2))
    done = whitening.whiten(table, fit)
    assert whitening.identity_error(done, 2) < 1e-12 and {r.deviation for r in done.collect()} == {144}


def test_huge_entries_stay_exact(spark):
    table = spark.createDataFrame([([10**9, 1],), ([-(10**9), 0],), ([5, 10**9],)], "vector array<long>")
    fit = whitening.fit_whitening(table)
    x = np.array([[10**9, 1], [-(10**9), 0], [5, 10**9]], object)
    assert sorted(int(r.deviation) for r in whitening.whiten(table, fit).collect()) == sorted(int((d**2).sum()) for d in 3 * x - x.sum(axis=0))
    same = whitening.fit_whitening(table.limit(1))
    assert same.n == 1 and len(same.variances) == 0
