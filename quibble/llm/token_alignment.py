"""Which tokens of one tokenizer stand for which tokens of another.

Tokenizer A is a byte-level BPE of the ``tokenizers`` library, tokenizer B a
``sentencepiece`` model with byte fallback.  Both see a text with a space in
front.  Where tokens of both end at the same byte, they are linked; the bytes
between two such places hold a group of tokens that stand for each other.  How
often two ids are linked in all texts tells good links from accidents.

Both tokenizers start anew at a single space between two other characters, so
texts are parted there and a worker process aligns each different part once.
The decoded bytes of either side's tokens must give the text back, so a token
ends where the bytes up to it do, also inside a character that tokens share.

A slice of texts becomes one stored row with the links of all its texts, as
numbers of its distinct id pairs.  Only distinct pairs are counted, joined with
the counts of all texts and brought back, so what is shuffled grows far slower
than the links.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quibble.llm.hashing import text_slices
from quibble.llm.ragged import Ragged, numbered
from quibble.operators.staging import Staging

REMEMBERED = 300_000  # parts of texts whose alignment a worker process keeps
PARTS_AT_ONCE = 4_000
BLOCK = 1 << 20  # characters of texts that are aligned at once

_PART = re.compile(r" (?=\S)(?<=\S )")
_B_SPACE = "▁"


class Alignment(NamedTuple):
    """Alignments of a list of texts: for each the number of tokens of either
    side, its links as pairs ``a << 32 | b``, and its groups written as
    ``a1,a2|b1;a3|b2,b3``.  Without tokens all of them are empty."""

    n_a: np.ndarray
    n_b: np.ndarray
    links: Ragged
    groups: list[str]


def _no_alignment(texts: int) -> Alignment:
    none = np.zeros(texts, np.int64)
    return Alignment(none, none, Ragged(np.empty(0, np.int64), none, none), [""] * texts)


def _one_after_other(parts: list[Alignment]) -> Alignment:
    links = Ragged.none(np.int64)
    starts = np.cumsum([0, *(len(part.links.values) for part in parts)])
    if parts:
        links = Ragged(
            np.concatenate([part.links.values for part in parts]),
            np.concatenate([part.links.starts + start for part, start in zip(parts, starts)]),
            np.concatenate([part.links.counts for part in parts]),
        )
    counts = [np.concatenate([np.empty(0, np.int64), *side]) for side in ([p.n_a for p in parts], [p.n_b for p in parts])]
    return Alignment(*counts, links, list(chain.from_iterable(part.groups for part in parts)))


class Aligner:
    def __init__(self, tokenizer_a: str, tokenizer_b: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(tokenizer_a)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_b)
        # Byte-level vocabularies write printable bytes as themselves and the
        # others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = self._a.get_added_tokens_decoder()
        tokens = sorted((i, token) for token, i in self._a.get_vocab().items())
        self._bytes_a = [b""] * (tokens[-1][0] + 1)
        for i, token in tokens:
            self._bytes_a[i] = token.encode() if i in special else bytes(byte_of[c] for c in token)
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.vocab_size())]
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(_B_SPACE, " ").encode()
            for i, piece in pieces
        ]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._parts = _no_alignment(0)

    def align(self, texts: list[str]) -> Alignment:
        """The alignment of each text.  A text that the tokens of either side
        don't give back has none."""
        aligned, first, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if len(text) > BLOCK or size > BLOCK or i + 1 == len(texts):
                end = i if len(text) > BLOCK else i + 1
                if end > first:
                    aligned.append(self._align_split([_PART.split(t) if t else [] for t in texts[first:end]]))
                if end == i:
                    aligned.append(self._align_long(text))
                first, size = i + 1, 0
        return _one_after_other(aligned)

    def _align_long(self, text: str) -> Alignment:
        blocks, at = [], 0
        while at < len(text):
            joint = _PART.search(text, at + BLOCK)
            blocks.append(self._align_split([_PART.split(text[at : joint.start() if joint else len(text)])]))
            at = joint.end() if joint else len(text)
        found = _one_after_other(blocks)
        if not found.n_a.all():
            return _no_alignment(1)
        return Alignment(
            found.n_a.sum(keepdims=True), found.n_b.sum(keepdims=True), found.links.joined([len(blocks)]), [";".join(found.groups)]
        )

    def _align_split(self, texts: list[list[str]]) -> Alignment:
        if len(self._known) > REMEMBERED:
            self._forget()
        if new := list(set().union(*texts).difference(self._known)):
            self._learn(new)
        codes = numbered(chain.from_iterable(texts), self._known)
        sizes = [len(parts) for parts in texts]
        limits = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        total = lambda values: np.diff(np.concatenate(([0], values.cumsum()))[limits])
        n_a, n_b = self._parts.n_a[codes], self._parts.n_b[codes]
        whole = total((n_a == 0).astype(np.int64)) == 0
        n_a, n_b = np.where(whole, total(n_a), 0), np.where(whole, total(n_b), 0)
        links = self._parts.links.take(codes).joined(sizes)
        links = links._replace(counts=links.counts * whole)
        strings = list(map(self._parts.groups.__getitem__, codes.tolist()))
        groups = [";".join(strings[a:b]) if kept else "" for a, b, kept in zip(limits[:-1], limits[1:], whole.tolist())]
        return Alignment(n_a, n_b, links, groups)

    def _learn(self, parts: list[str]) -> None:
        # Parts can stand side by side again, but for those at the ends of texts
        # that begin or end with white space.
        plain, odd = [], []
        for part in parts:
            (odd if part[0].isspace() or part[-1].isspace() else plain).append(part)
        runs = [plain[i : i + PARTS_AT_ONCE] for i in range(0, len(plain), PARTS_AT_ONCE)] + [[part] for part in odd]
        new = _one_after_other([self._parts, *chain.from_iterable(map(self._align_run, runs))])
        self._known.update(zip([*plain, *odd], range(len(self._known), len(self._known) + len(parts))))
        self._parts = new

    def _align_run(self, parts: list[str]) -> list[Alignment]:
        text = " ".join(parts)  # sentencepiece adds the space in front itself
        data = (" " + text).encode()
        ids_a = self._a.encode(" " + text, add_special_tokens=False).ids
        ids_b = self._b.encode(text, num_threads=1)
        tokens_a = list(map(self._bytes_a.__getitem__, ids_a))
        tokens_b = list(map(self._bytes_b.__getitem__, ids_b))
        if b"".join(tokens_a) != data or b"".join(tokens_b) != data:
            if len(parts) == 1:
                return [_no_alignment(1)]
            half = len(parts) // 2
            return self._align_run(parts[:half]) + self._align_run(parts[half:])
        ends_a, ends_b = (np.fromiter(map(len, tokens), np.int64).cumsum() for tokens in (tokens_a, tokens_b))
        bounds = np.cumsum([len(part.encode()) + 1 for part in parts])
        return [_grouped(np.array(ids_a), ends_a, np.array(ids_b), ends_b, bounds)]


def _grouped(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray) -> Alignment:
    """The alignment of the texts that end at ``bounds``, from all their tokens."""
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    links = ids_a[np.isin(ends_a, shared, assume_unique=True)] << 32 | ids_b[np.isin(ends_b, shared, assume_unique=True)]
    ends = np.concatenate([ends_a, ends_b])
    side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
    group = np.searchsorted(shared, ends)
    order = np.lexsort((ends, side, group))
    marks = np.where(np.isin(ends, shared), side + 1, 0)[order]
    written = [f"{i}{',|;'[mark]}" for i, mark in zip(np.concatenate([ids_a, ids_b])[order].tolist(), marks.tolist())]
    upto = np.searchsorted(group[order], np.searchsorted(shared, bounds), "right").tolist()
    groups = ["".join(written[a:b])[:-1] for a, b in zip([0, *upto], upto)]
    count = lambda places: np.diff(np.searchsorted(places, bounds, "right"), prepend=0)
    counts = count(shared)
    return Alignment(count(ends_a), count(ends_b), Ragged(links, counts.cumsum() - counts, counts), groups)


@lru_cache(maxsize=1)
def _aligner(tokenizer_a: str, tokenizer_b: str) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    return Aligner(tokenizer_a, tokenizer_b)


_MEASURES = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string"


def _slice_row(aligner: Aligner, texts: pa.Array, ids: pa.Array) -> dict[str, pa.Array]:
    n_a, n_b, links, groups = aligner.align(texts.fill_null("").to_pylist())
    digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
    pairs = links.take(np.arange(len(groups))).values
    distinct, numbers, times = np.unique(pairs, return_inverse=True, return_counts=True)
    columns = [ids, *map(pa.array, (n_a, n_b, links.counts, digests))]
    docs = pa.StructArray.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "groups_sha256"])
    return {"docs": docs, "links": pa.array(numbers.astype(np.int32)), "pairs": pa.array(distinct), "times": pa.array(times)}


def align_tokens(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For each row its id, the numbers of tokens ``n_a`` and ``n_b``, of groups
    and of links, ``groups_sha256`` over the groups, and of its links the sum of
    their counts in all texts and how many are the most frequent of their B id.

    A text that is NULL or empty, or that the tokens of either side don't give
    back, has no tokens: zeros and an empty digest.  Repeated rows and rows
    without an id are all returned and counted."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    staging = Staging(docs.sparkSession, "alignment")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_a, tokenizer_b)
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(1)):
                part = batch.slice(first, end - first)
                row = _slice_row(aligner, part.column(1), part.column(0))
                lists = [
                    pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                    for values in row.values()
                ]
                yield pa.RecordBatch.from_arrays(lists, list(row))

    slices = staging.write(
        texts.mapInArrow(
            aligned,
            f"docs array<struct<id {id_type}, {_MEASURES}>>, links array<int>, pairs array<bigint>, times array<bigint>",
        ).withColumn("slice", F.monotonically_increasing_id())
    )
    held = staging.write(
        slices.select("slice", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "held")).select("slice", "at", "held.*")
    )
    counts = held.groupBy(F.col("pairs")).agg(F.sum("times").alias("count"))
    b_id = F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))
    counts = staging.write(counts.withColumn("b", b_id))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))  # a row for each B id: no more than its vocabulary
    rated = counts.join(F.broadcast(highest), "b").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    back = held.join(rated, "pairs").select("slice", "at", "count", "best")
    schema = f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"

    def summed(texts_of: pa.Table, pairs_of: pa.Table) -> pa.Table:
        # One slice of texts and the counts of its pairs, in any order.
        rows = pa.concat_arrays([chunk.flatten() for chunk in texts_of["docs"].chunks])
        at = pa.concat_arrays([chunk.flatten() for chunk in texts_of["links"].chunks]).to_numpy()
        limits = np.concatenate(([0], np.cumsum(rows.field("n_groups").to_numpy())))
        sums = []
        for name in ("best", "count"):
            of_pair = np.zeros(pairs_of.num_rows, np.int64)
            of_pair[pairs_of["at"].to_numpy()] = pairs_of[name].to_numpy()
            upto = np.concatenate(([0], of_pair[at].cumsum()))
            sums.append(pa.array(upto[limits[1:]] - upto[limits[:-1]]))
        columns = [rows.field(i) for i in range(5)]
        return pa.Table.from_arrays(
            [*columns[:4], columns[3], *sums, columns[4]],
            ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
        )

    by_slice = slices.select("slice", "docs", "links").groupBy("slice").cogroup(back.groupBy("slice"))
    return by_slice.applyInArrow(summed, schema).withColumnRenamed("id", id_col)
