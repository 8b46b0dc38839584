"""Encoding in matrices, alignment of two tokenizers and whitening, against the
libraries, plain loops and exact whole numbers."""

import base64
import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from quibble.llm.hashing import prepare_texts
from quibble.llm.jobs import tokenizer_path
from quibble.llm.matrix_bpe import WORDS, decode_words, encode_words
from quibble.llm.token_alignment import align_tokens
from quibble.llm.whitening import spectral_components, whiten


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    parts = ["the ", "word, ", " ", "  ", "\n", "\t", "a", "é", "漢", "😀", "'ll", "12", ".", "<|endoftext|>", "</s>",
             "<0x41>", "▁", "\x1c", "\x85", "　", "Σ"]
    # The mark of sentencepiece for a space can't be given back, so most texts go without it.
    plain = [part for part in parts if part != "▁"]
    made = ["".join(rng.choice(parts if k % 9 == 0 else plain) for _ in range(rng.choice([1, 4, 40, 900]))) for k in range(150)]
    letters = "".join(rng.choice("acgt") for _ in range(5000))
    return [*made, None, "", " ", "   ", letters, "a" * 3001, "漢字" * 900, "ab cd " * 300_000, made[5], made[5]]


def test_matrix_tokens_equal_the_library(spark, texts):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    prepare_texts(spark)
    rows = [(k, text, "old", b"old") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, decoded binary")
    found = decode_words(encode_words(docs, path), path)
    assert sorted(found.columns) == sorted(docs.columns)
    got = {row.doc_id: row for row in found.collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        assert got[k].token_ids == library.encode_ordinary(text or "")
        assert bytes(got[k].decoded) == (text or "").encode()
    assert encode_words(docs.limit(0), path).collect() == []


def _whole_text_alignment(text, a, b, bytes_a, bytes_b):
    """Groups as pairs of id lists, from the tokens of the whole text."""
    if not text:
        return []
    whole = (" " + text).encode()
    sides = []
    for ids, token_bytes in ((a.encode(" " + text, add_special_tokens=False).ids, bytes_a), (b.encode(text), bytes_b)):
        tokens = [token_bytes(i) for i in ids]
        if b"".join(tokens) != whole:
            return []
        sides.append(dict(zip(np.cumsum([len(token) for token in tokens]).tolist(), ids)))
    groups, first = [], 0
    for end in sorted(sides[0].keys() & sides[1].keys()):
        groups.append(tuple([i for at, i in side.items() if first < at <= end] for side in sides))
        first = end
    return groups


def test_alignment_equals_that_of_whole_texts(spark, texts):
    short = [text for text in texts if text is None or len(text) < 20_000]
    path_a, path_b = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    with open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as file:  # the same vocabulary as bytes
        of_a = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    of_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    groups = [_whole_text_alignment(text, a, b, of_a.__getitem__, of_b) for text in short]
    counts = Counter((x[-1], y[-1]) for found in groups for x, y in found)
    highest = defaultdict(int)
    for (_, y), count in counts.items():
        highest[y] = max(highest[y], count)

    prepare_texts(spark)
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(short)], "doc_id long, text string, links int")
    got = {row.doc_id: row for row in align_tokens(docs, path_a, path_b).collect()}
    assert len(got) == len(short) and any(groups) and not all(groups)
    for k, found in enumerate(groups):
        row, links = got[k], [(x[-1], y[-1]) for x, y in found]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        assert (row.n_a, row.n_b) == (sum(len(x) for x, _ in found), sum(len(y) for _, y in found))
        assert row.n_groups == row.n_links == len(links)
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if found else "")
    assert align_tokens(docs.limit(0), path_a, path_b).collect() == []


def test_alignment_collects_no_lists_of_counts(spark, texts, capsys):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    aligned = align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    aligned.explain()
    # A list holds the counts of many slices as objects in memory at once.
    assert "collect_list" not in capsys.readouterr().out
    assert sorted((r.doc_id, r.n_a > 0, r.count_sum >= r.n_links) for r in aligned.collect()) == [(1, True, True), (2, False, True)]


@pytest.mark.parametrize(
    "matrix",
    [np.diag([3.0, 1.0, 2.0]), np.eye(4), np.ones((6, 6)), np.diag(10.0 ** -np.arange(12)), np.diag([2.0, 2, 2, 1, 1, 5])],
    ids=["distinct", "all equal", "one direction", "graded", "repeated"],
)
def test_components_of_known_matrices(matrix):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal(matrix.shape))
    matrix = turn @ matrix @ turn.T
    values, vectors = spectral_components(matrix, len(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0]).tolist()
    odd = [None, [], [None] + good[0][1:], [math.nan] + good[0][1:], [math.inf] + good[0][1:]]
    rows = [(k, v, "x") for k, v in enumerate([*good, good[0], *odd])] + [(0, good[0], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = whiten(vectors, most=4).toPandas()
    kept = [*good, good[0], good[0]]
    x = np.floor(64 * np.array(kept)).astype(int) + 1_000_000
    n = len(kept)
    assert len(found) == 4 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    assert found[found["vec_id"] == 7]["deviation"].tolist() == [exact[7]] * 4
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    for component in range(1, 5):
        mine = found[found["component"] == component].sort_values("vec_id", kind="stable")
        want = (x[7] - x.mean(axis=0)) @ directions[:, -component] / np.sqrt(values[-component])
        assert np.isclose(abs(mine[mine["vec_id"] == 7]["whitened"].iloc[0]), abs(want))
        assert np.isclose(mine["explained"].iloc[0], values[-component] / np.trace(covariance))
    # The sixth dimension never varies and is no component.
    assert whiten(vectors, most=32).agg({"component": "max"}).first()[0] == 5
    assert whiten(vectors.limit(0)).collect() == []
