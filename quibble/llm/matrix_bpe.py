"""Byte-level BPE whose merges run on whole matrices of words at once.

The split pattern cuts a text into words.  Words that a worker process has not
seen before are gathered by length into padded matrices, one word a row and one
token a cell.  In each round every row merges its leftmost pair of lowest rank:
the ranks of all pairs come from a hash table in numpy arrays, the merged token
takes the place of the left one, and the cells after it move up.  Rows without
a pair left are taken out, so late rounds work on few rows.

A word too long for a matrix is merged alone, and there a round merges every
place of the lowest pair at once, as long as that is what merging them one by
one from the left would do.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quibble.llm.hashing import mix, text_slices
from quibble.llm.ragged import Ragged, numbered
from quibble.llm.token_counts import split_words

# The split pattern of byte-level BPE vocabularies of this kind.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONGEST_ROW = 256  # bytes of a word that still goes into a matrix
CELLS = 1 << 20  # of one matrix
BLOCK = 1 << 20  # characters of a long text that are encoded at once
REMEMBERED = 300_000  # words whose tokens a worker process keeps

# White space after another character: no word reaches across.
_JOINT = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")

_NO_PAIR = np.int32(2**31 - 1)
_NO_TOKEN = np.int32(-1)


class PairRanks:
    """The rank of each pair of tokens that the vocabulary joins, in an open
    hash table that looks up arrays of pairs."""

    def __init__(self, lefts: np.ndarray, rights: np.ndarray, ranks: np.ndarray):
        self._mask = (1 << (4 * len(ranks)).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, _NO_PAIR, np.int32)
        keys = self._key(lefts, rights)
        at = self._home(keys)
        while len(keys):
            free = self._keys[at] == -1
            self._keys[at[free]] = keys[free]
            placed = self._keys[at] == keys
            self._ranks[at[placed]] = ranks[placed]
            keys, ranks, at = keys[~placed], ranks[~placed], (at[~placed] + 1) & self._mask

    @staticmethod
    def _key(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        return (lefts.astype(np.int64) << 32) | rights.astype(np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(self._mask)).astype(np.int64)

    def __call__(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``_NO_PAIR`` where there is none.  A missing
        token, -1, is in no pair."""
        flat = np.flatnonzero((lefts >= 0) & (rights >= 0))
        ranks = np.full(lefts.shape, _NO_PAIR, np.int32)
        keys = self._key(lefts.reshape(-1)[flat], rights.reshape(-1)[flat])
        at = self._home(keys)
        while len(keys):
            held = self._keys[at]
            found = held == keys
            ranks.reshape(-1)[flat[found]] = self._ranks[at[found]]
            on = ~found & (held != -1)
            flat, keys, at = flat[on], keys[on], (at[on] + 1) & self._mask
        return ranks


class MatrixEncoder:
    """Encoder and decoder for a file of ranks: each line a token in base64 and
    its rank, which is its id as well."""

    def __init__(self, path: str, pattern: str = WORDS):
        with open(path, "rb") as file:
            self._rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._split = regex.compile(pattern).findall
        self._byte = np.array([self._rank[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (self._rank[token[:i]], self._rank[token[i:]], rank)
            for token, rank in self._rank.items()
            for i in range(1, len(token))
            if token[:i] in self._rank and token[i:] in self._rank
        ]
        self._pairs = PairRanks(*np.array(pairs, np.int32).T)
        tokens = {rank: token for token, rank in self._rank.items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._lengths = np.array([len(token) for token in ordered])
        self._starts = self._lengths.cumsum() - self._lengths
        self._bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._tokens = Ragged.none(np.int32)

    def encode(self, texts: list[str]) -> Ragged:
        """Tokens of each text."""
        units = [split_words(text) for text in texts]
        if len(self._known) > REMEMBERED:
            self._forget()
        if new := list(set().union(*units).difference(self._known)):
            self._learn(new)
        found = self._tokens.take(numbered(chain.from_iterable(units), self._known))
        return found.joined([len(u) for u in units])

    def encode_long(self, text: str) -> np.ndarray:
        """Tokens of one text of any length, a block at a time."""
        ids, at = [np.empty(0, np.int32)], 0
        while at < len(text):
            joint = _JOINT.search(text, at + BLOCK)
            end = joint.start() if joint else len(text)
            ids.append(self.encode([text[at:end]]).values)
            at = end
        return np.concatenate(ids)

    def _learn(self, units: list[str]) -> None:
        # Letters after at most one space are one word; this spares most calls.
        split = [[u] if u.isalpha() or (u[0] == " " and u[1:].isalpha()) else self._split(u) for u in units]
        words = dict.fromkeys(chain.from_iterable(split))
        words = dict(zip(words, range(len(words))))
        merged = self.merge([word.encode() for word in words])
        new = merged.take(numbered(chain.from_iterable(split), words)).joined([len(s) for s in split])
        self._known.update(zip(units, range(len(self._known), len(self._known) + len(units))))
        self._tokens = self._tokens.followed_by(new)

    def merge(self, words: list[bytes]) -> Ragged:
        """Tokens of each word.  A word that is a token itself stays whole."""
        whole = np.fromiter((self._rank.get(word, -1) for word in words), np.int32, len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        rows, ids, counts = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]], [np.ones((whole >= 0).sum(), np.int64)]
        for i in np.flatnonzero((whole < 0) & (lengths > LONGEST_ROW)).tolist():
            rows.append(np.array([i]))
            ids.append(self._merge_one(self._byte[np.frombuffer(words[i], np.uint8)]))
            counts.append(np.array([len(ids[-1])]))
        left = np.flatnonzero((whole < 0) & (lengths <= LONGEST_ROW))
        left = left[np.argsort(lengths[left], kind="stable")]
        while len(left):
            # Rows of one matrix are at most half padding.
            end = int(np.searchsorted(lengths[left], 2 * lengths[left[0]], "right"))
            end = min(end, max(CELLS // int(lengths[left[end - 1]]), 1))
            here, left = left[:end], left[end:]
            inside = np.arange(lengths[here[-1]]) < lengths[here, None]
            cells = np.full(inside.shape, _NO_TOKEN, np.int32)
            cells[inside] = self._byte[np.frombuffer(b"".join(map(words.__getitem__, here.tolist())), np.uint8)]
            for ended, tokens in self._merge_rows(cells):
                real = tokens != _NO_TOKEN
                rows.append(here[ended])
                ids.append(tokens[real])
                counts.append(real.sum(axis=1))
        order = np.argsort(np.concatenate(rows))
        counts = np.concatenate(counts)
        return Ragged(np.concatenate(ids), (counts.cumsum() - counts)[order], counts[order])

    def _merge_rows(self, cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(numbers of rows, their tokens and padding) as rows come to an end."""
        rows = np.arange(len(cells))
        ranks = self._pairs(cells[:, :-1], cells[:, 1:])
        while len(rows):
            if not ranks.shape[1]:
                yield rows, cells
                return
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            on = lowest != _NO_PAIR
            yield rows[~on], cells[~on]
            rows, cells, ranks, at, lowest = rows[on], cells[on], ranks[on], at[on], lowest[on]
            each = np.arange(len(rows))
            cells[each, at] = lowest
            kept = np.ones(cells.shape, bool)
            kept[each, at + 1] = False
            cells = cells[kept].reshape(len(rows), cells.shape[1] - 1)
            ranks = ranks[kept[:, 1:]].reshape(len(rows), ranks.shape[1] - 1)
            left = at > 0
            ranks[each[left], at[left] - 1] = self._pairs(cells[each[left], at[left] - 1], cells[each[left], at[left]])
            right = at < ranks.shape[1]
            ranks[each[right], at[right]] = self._pairs(cells[each[right], at[right]], cells[each[right], at[right] + 1])

    def _merge_one(self, ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs(ids[:-1], ids[1:])
        while len(ranks) and (lowest := ranks.min()) != _NO_PAIR:
            at = np.flatnonzero(ranks == lowest)
            # Of overlapping pairs, as in "aaa", the left one goes first.
            run = np.concatenate(([True], np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[run.cumsum() - 1]) % 2 == 0]
            around = np.concatenate(([_NO_TOKEN], ids, [_NO_TOKEN, _NO_TOKEN]))
            before = np.where(np.concatenate(([False], np.diff(at) == 2)), lowest, around[at])
            new = np.full(len(at), lowest)
            # A merged token that forms a lower pair has to go on with that one.
            lower = np.minimum(self._pairs(before, new), self._pairs(new, around[at + 3])) < lowest
            if lower.any():
                at = at[: lower.argmax() + 1]
            ids[at] = lowest
            ids = np.delete(ids, at + 1)
            at = at - np.arange(len(at))
            ranks = np.delete(ranks, np.minimum(at + np.arange(len(at)) + 1, len(ranks) - 1))
            ranks = ranks[: len(ids) - 1]
            for pair in (at[at > 0] - 1, at[at < len(ids) - 1]):
                ranks[pair] = self._pairs(ids[pair], ids[pair + 1])
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of some tokens; ids that the file lacks give none."""
        ids = ids[(ids >= 0) & (ids < len(self._lengths))]
        lengths = self._lengths[ids]
        ends = lengths.cumsum()
        if not len(ends):
            return b""
        return self._bytes[np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=1)
def _encoder(path: str) -> MatrixEncoder:
    return MatrixEncoder(path)


def encode_words(docs: DataFrame, ranks: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``ids_col``: the tokens of each whole text.

    ``ranks`` is the path of a file of ranks on every machine.  There are no
    special tokens; their strings are ordinary text.  A NULL text counts as
    empty and gives an empty array.  All rows and other columns are kept,
    repeated ones too; a column already named ``ids_col`` is replaced."""
    kept = docs.drop(ids_col)
    position = kept.columns.index(text_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for first, end, data, _ in text_slices(batch.column(position)):
                part = batch.slice(first, end - first)
                texts = part.column(position).fill_null("").to_pylist()
                if len(texts) == 1 and len(data) > BLOCK:
                    ids = encoder.encode_long(texts[0])
                    limits = np.array([0, len(ids)])
                else:
                    ids, _, counts = encoder.encode(texts)
                    limits = np.concatenate(([0], counts.cumsum()))
                column = pa.ListArray.from_arrays(limits.astype(np.int32), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids_col])

    return kept.mapInArrow(encoded, kept.select("*", F.lit(None).cast("array<int>").alias(ids_col)).schema)


def decode_words(docs: DataFrame, ranks: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the binary column ``bytes_col``: the bytes of each row's
    tokens, none for a NULL array.  A column already named ``bytes_col`` is
    replaced."""
    kept = docs.drop(bytes_col)
    position = kept.columns.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            ids = (row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0, np.int32)
                   for row in batch.column(position))
            column = pa.array([encoder.decode(row) for row in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, bytes_col])

    return kept.mapInArrow(decoded, kept.select("*", F.lit(None).cast("binary").alias(bytes_col)).schema)
