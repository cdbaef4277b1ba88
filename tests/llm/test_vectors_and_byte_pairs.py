"""Byte-pair encoding, whitening and vector codes against libraries and plain NumPy, on
small tables that the tests build."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

pytest.importorskip("pdforge.llm")

import tiktoken
from pyspark.sql import functions as F

from pdforge.llm import byte_pairs, contour_eigen, jobs, vector_codes, vector_sums, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables as jobs expect them; returns the function and the folder."""

    def write(name: str, rows: list, schema: str) -> str:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    texts = [None, "", " ", "  \n\t x  y ", "don't we'll I'M", "a" * 5000, " " * 3000 + "b", "ab" * 4000, "\x1c\x1f\x85\xa0z", "<|endoftext|> x", "日本語のテキスト 12345 ١٢٣"]
    letters = "etaoin shrdlu\n\t'.,!?0123456789éüñßøжд中文한😀‍́\U00011de5՘"
    return texts + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 200))) for _ in range(400)]


def test_token_ids_are_those_of_the_merges(spark, folder):
    ranks = byte_pairs.read_ranks(ranks_path())
    merges = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    data_dir = folder("documents", list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in jobs.token_round_trip(spark, data_dir).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        ids = merges.encode_ordinary(text or "")
        want = (k, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(found[k]) == want, text


def test_small_vocabulary_with_dead_ends():
    """Few merges, so that the longest token is often the wrong one."""
    rng = random.Random(9)
    for _ in range(40):
        ranks = {bytes([b]): k for k, b in enumerate(b"abc")}
        while len(ranks) < 14:
            ranks.setdefault(rng.choice(list(ranks)) + rng.choice(list(ranks)), len(ranks))
        codec = byte_pairs.BytePairEncoder(ranks)
        for _ in range(100):
            piece = bytes(rng.choices(b"abc", k=rng.randrange(1, 25)))
            want = [ranks[piece]] if piece in ranks else [ranks[p] for p in byte_pairs.merge_by_rank(piece, ranks)]
            assert codec.piece_ids(piece) == want


def test_encoding_keeps_other_columns_and_nulls(spark):
    table = spark.createDataFrame([(1, "some text", "x"), (2, None, None)], "ids long, text string, tokens string")
    out = table.withColumn("encoded", byte_pairs.encode_text(F.col("text"), ranks_path()))
    out = out.withColumn("decoded", byte_pairs.decode_ids(F.col("encoded"), ranks_path())).orderBy("ids").collect()
    assert [(r.ids, r.tokens, bytes(r.decoded)) for r in out] == [(1, "x", b"some text"), (2, None, b"")]
    nothing = spark.createDataFrame([(None,)], "ids binary").select(byte_pairs.decode_ids(F.col("ids"), ranks_path()))
    assert nothing.first()[0] is None


def spectrum(values: list[float]) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    return (turn * np.array(values)) @ turn.T


@pytest.mark.parametrize(
    "matrix",
    [
        np.cov(np.random.default_rng(0).standard_normal((40, 90))),
        np.eye(20),
        np.diag([3.0, 0.0, 3.0, 1.0]),
        np.array([[2.0]]),
        np.zeros((3, 3)),
        spectrum([10.0**-k for k in range(25)]),
        spectrum([5.0] * 20 + [1.0] * 20),
        spectrum([4.0, 2.0] + [0.0] * 30),
    ],
)
def test_leading_eigenpairs(matrix):
    matrix = (matrix + matrix.T) / 2
    values, vectors = contour_eigen.leading_eigenpairs(matrix, 12)
    want = np.linalg.eigvalsh(matrix)[::-1]
    largest = max(want[0], 1e-300)
    assert len(values) == min(12, (want > 2e-12 * largest).sum())
    np.testing.assert_allclose(values, want[: len(values)], atol=1e-14 * largest)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-13 * largest)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def some_embeddings(rows: int, size: int = 12) -> list[tuple]:
    rng = np.random.default_rng(7)
    made = (rng.standard_normal((rows, size)) * np.linspace(0.5, 0.1, size)).astype(np.float32).tolist()
    out = [(3 * k, v, None if k % 7 == 0 else k % 4) for k, v in enumerate(made)]
    bad = [None, [], [None] * size, [float("nan")] + [0.0] * (size - 1), [float("inf")] * size, [0.1] * (size - 1)]
    return out + [(10_001 + k, v, 0) for k, v in enumerate(bad)] + [(20_000, made[0], 1), (20_001, made[0], 1)]


def kept(rows: list[tuple], size: int = 12) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == size and all(x is not None and np.isfinite(x) for x in r[1])]


def test_whitened_embeddings(spark, folder):
    rows = some_embeddings(300)
    found = jobs.whitened_embeddings(spark, folder("embeddings", rows, EMBEDDINGS)).toPandas()
    good = kept(rows)
    x = np.floor(64 * np.array([r[1] for r in good], float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - total / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in good]].to_numpy()
    assert got.shape == want.shape == (n, 12)
    sign = np.sign((got * want).sum(0))
    np.testing.assert_allclose(got * sign, want, atol=1e-9)
    exact = {r[0]: int(d) for r, d in zip(good, ((n * x - total) ** 2).sum(1))}
    assert all(exact[i] == d for i, d in zip(found.vec_id, found.deviation))
    np.testing.assert_allclose(found.explained, (values[::-1] / values.sum())[found.component - 1], rtol=1e-9)
    assert set(found.n) == {n} and found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-10


def test_vector_codes(spark, folder):
    rows = some_embeddings(700)
    found = {r.vec_id: r for r in jobs.vector_codes(spark, folder("embeddings", rows, EMBEDDINGS)).collect()}
    good = sorted(kept(rows))
    x = np.floor(1024 * np.array([r[1] for r in good], float)).astype(int)
    books = [x[:256, 3 * p : 3 * p + 3].copy() for p in range(4)]

    def nearest(p: int) -> np.ndarray:
        return ((x[:, None, 3 * p : 3 * p + 3] - books[p]) ** 2).sum(2)

    for _ in range(4):
        for p in range(4):
            code = nearest(p).argmin(1)
            for entry in set(code):
                mine = x[code == entry, 3 * p : 3 * p + 3]
                books[p][entry] = mine.sum(0) // len(mine)
    codes = np.array([nearest(p).argmin(1) for p in range(4)]).T
    errors = sum(nearest(p).min(1) for p in range(4)).tolist()
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    labels = [r[2] for r in good]
    per_label = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in labels}
    want = {(r[0], bytes(c.tolist()).hex(), e, per_label[r[2]], digest) for r, c, e in zip(good, codes, errors)}
    assert {tuple(r) for r in found.values()} == want


def test_few_equal_and_no_vectors(spark, folder):
    empty = spark.createDataFrame([], EMBEDDINGS)
    equal = spark.createDataFrame([(k, [0.5, -0.5], 1) for k in range(5)], EMBEDDINGS)
    for table, rows in ((empty, 0), (equal, 5)):
        vectors = vector_sums.finite_vectors(table, "embedding")
        fitted = whitening.fit_whitening(vectors, "embedding", components=3)
        assert (fitted.rows, len(fitted.variances)) == (rows, 0)
        assert whitening.identity_error(vectors, "embedding", fitted) == 0
        books = vector_codes.fit_codebooks(vectors, "vec_id", "embedding", parts=4)
        coded = vectors.select(vector_codes.encode_vectors(F.col("embedding"), books).alias("c")).collect()
        assert [tuple(r.c) for r in coded] == [([0, 0, 0, 0], 0)] * rows
    data_dir = folder("embeddings", [], EMBEDDINGS)
    assert jobs.whitened_embeddings(spark, data_dir).count() == jobs.vector_codes(spark, data_dir).count() == 0


def test_huge_components_do_not_overflow(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0], 1), (2, [-1e30, 1.0], 1), (3, [0.0, 2.0], 1)], EMBEDDINGS)
    fitted = whitening.fit_whitening(table, "embedding", components=2)
    found = table.select(whitening.whiten(F.col("embedding"), fitted).alias("w")).collect()
    assert found[0].w.deviation is None and np.isfinite(found[0].w.whitened).all()
    books = vector_codes.fit_codebooks(table, "vec_id", "embedding", parts=2)
    assert table.select(vector_codes.encode_vectors(F.col("embedding"), books).alias("c")).where("c.error = 0").count() == 3
