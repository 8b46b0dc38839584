"""Byte-level BPE encoding that reuses chunks shared by documents.

Texts are cut into chunks where a rolling hash of the last bytes says so.  The
cuts depend on the content alone, so a passage copied into other documents,
at any offset, is cut into the same chunks.  A worker process encodes each
different chunk once and keeps the result, up to a fixed amount of text.

A cut can fall inside a word, where the tokens on both sides are wrong.  Each
joint is therefore repaired.  Within a chunk the first and last safe points are
known: places where the tokenizer starts anew whatever comes before or after.
The tokens between them are final.  The text around the joint, from the last
safe point on the left to the first one on the right, is encoded again; when a
chunk has no safe point the repair reaches into the next chunk, until both ends
agree with the tokens that are kept.  The result is exactly the encoding of the
whole text.

New chunks and joints of a slice of texts are encoded together, and within them
a word, which is a safe unit as well, is encoded once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quibble.llm.hashing import seeds, text_slices
from quibble.llm.token_counts import split_words

WINDOW = 32  # bytes that decide on a cut; a power of two
CHUNK_BITS = 11  # chunks have 2 to this power bytes on average
REMEMBERED_BYTES = 8 << 20  # of chunks whose tokens are kept
REMEMBERED_WORDS = 200_000
SLICE = 1 << 20  # bytes of text that are encoded at once

# The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# After a letter the pattern always starts anew at a single space before a
# letter, and at a mark that can't continue the word.
_SAFE = r"(?<=\p{L})(?= \p{L}|[.,;:!?])"
_FIRST_SAFE = regex.compile(_SAFE)
_LAST_SAFE = regex.compile("(?r)" + _SAFE)


class _Vocabulary:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Byte-level vocabularies write printable bytes as themselves and the
        # others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in stored["model"]["vocab"].items()
            if token not in self.special
        }
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        tokens = {rank: token for token, rank in ranks.items()}
        tokens |= {number: text.encode() for text, number in self.special.items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._lengths = np.array([len(t) for t in ordered])
        self._starts = np.concatenate(([0], self._lengths.cumsum()[:-1]))
        self._bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))

        self._forget()

    def _forget(self) -> None:
        self._words: dict[str, int] = {}
        self._word_ids = np.empty(1 << 16, np.int32)
        self._word_ends = np.zeros(1 << 16, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = [self._encoding.encode_ordinary(word) for word in words]
        ends = np.cumsum([len(ids) for ids in found]) + self._word_ends[len(self._words)]
        old = self._word_ends[len(self._words)]
        if ends[-1] > len(self._word_ids):
            self._word_ids = np.resize(self._word_ids, 2 * ends[-1])
        if len(self._words) + len(words) >= len(self._word_ends):
            self._word_ends = np.resize(self._word_ends, 2 * (len(self._words) + len(words)))
        self._word_ids[old : ends[-1]] = np.fromiter(chain.from_iterable(found), np.int32)
        self._word_ends[len(self._words) + 1 : len(self._words) + len(words) + 1] = ends
        self._words.update(zip(words, range(len(self._words), len(self._words) + len(words))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Tokens of each text; special tokens' strings are ordinary text."""
        words = [split_words(text) for text in texts]
        here = set().union(*words)
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        if new := list(here.difference(self._words)):
            self._learn(new)
        codes = np.fromiter(map(self._words.__getitem__, chain.from_iterable(words)), np.int64)
        starts, ends = self._word_ends[codes], self._word_ends[codes + 1]
        upto = np.concatenate(([0], (ends - starts).cumsum()))
        ids = self._word_ids[np.repeat(starts - upto[:-1], ends - starts) + np.arange(upto[-1])]
        limits = upto[np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))]
        return [ids[a:b] for a, b in zip(limits[:-1], limits[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self._lengths[ids]
        ends = lengths.cumsum()
        if not len(ends):
            return b""
        at = np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])
        return self._bytes[at].tobytes()


class _Chunk(NamedTuple):
    """Text before the first safe point, the text up to the last one, which is
    None where there is no safe point, and the text after it."""

    head: str
    body: str | None
    tail: str


class ChunkEncoder:
    def __init__(self, path: str):
        self.vocabulary = _Vocabulary(path)
        self._known: dict[bytes, tuple[_Chunk, np.ndarray | None]] = {}
        self._held = 0
        self._value = seeds(256, 11_000)
        self._base = int(seeds(1, 12_000)[0]) | 1

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Positions after which the last ``WINDOW`` bytes ask for a cut."""
        if len(data) <= WINDOW:
            return np.empty(0, np.int64)
        rolling, width = self._value[data], 1
        while width < WINDOW:  # two neighbouring windows make one of twice the width
            rolling = rolling[:-width] * np.uint64(pow(self._base, width, 1 << 64)) + rolling[width:]
            width *= 2
        after = np.flatnonzero(rolling[:-1] >> np.uint64(64 - CHUNK_BITS) == 0) + WINDOW
        return after[(data[after] & 0xC0) != 0x80]

    def encode_slice(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Tokens of each text of a slice."""
        cuts = self.cuts(data)
        whole = data.tobytes()
        places = np.searchsorted(cuts, bounds)
        parts: list[list[bytes] | int] = []  # the chunks of a plain text, or a special token
        first = [0]
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            text = whole[a:b]
            if b"<|" in text:
                parts += self._parted(text)
            else:
                # A window must not reach into the text before.
                inside = cuts[places[k] : places[k + 1]] - a
                parts.append(_pieces(text, inside[inside >= WINDOW].tolist()))
            first.append(len(parts))
        ids = self._encode(parts)
        return [np.concatenate(ids[a:b]) if b - a > 1 else ids[a] for a, b in zip(first[:-1], first[1:])]

    def _parted(self, data: bytes) -> list[list[bytes] | int]:
        """A text that may hold the strings of special tokens, which stand for
        those tokens and part the text."""
        text, parts, at = data.decode(), [], 0
        for match in self.vocabulary.special_pattern.finditer(text):
            parts += [self._plain(text[at : match.start()]), self.vocabulary.special[match[0]]]
            at = match.end()
        return [*parts, self._plain(text[at:])]

    def _plain(self, text: str) -> list[bytes]:
        data = text.encode()
        return _pieces(data, self.cuts(np.frombuffer(data, np.uint8)).tolist())

    def _encode(self, parts: list[list[bytes] | int]) -> list[np.ndarray]:
        plain = [part for part in parts if not isinstance(part, int)]
        self._encode_new(set().union(*plain).difference(self._known))
        joints: list[str] = []
        layout: list[list[np.ndarray]] = []  # of each text the tokens between its joints
        for chunks in plain:
            bodies, text = [], ""
            for chunk, tokens in map(self._known.__getitem__, chunks):
                text += chunk.head
                if tokens is not None:
                    joints.append(text)
                    bodies.append(tokens)
                    text = chunk.tail
            joints.append(text)
            layout.append(bodies)
        repaired = iter(self.vocabulary.encode(joints))
        texts = iter(layout)
        ids = []
        for part in parts:
            if isinstance(part, int):
                ids.append(np.array([part], np.int32))
            else:
                ids.append(np.concatenate([*chain.from_iterable((next(repaired), body) for body in next(texts)), next(repaired)]))
        if self._held > REMEMBERED_BYTES:
            self._known, self._held = {}, 0
        return ids

    def _encode_new(self, chunks: set[bytes]) -> None:
        split = {data: _safe_parts(data.decode()) for data in chunks}
        with_body = [data for data, chunk in split.items() if chunk.body is not None]
        tokens = dict(zip(with_body, self.vocabulary.encode([split[data].body for data in with_body])))
        for data, chunk in split.items():
            # Copies of the tokens, so that a kept chunk doesn't hold its whole slice.
            body = tokens[data].copy() if data in tokens else None
            self._known[data] = chunk._replace(body=None), body
            self._held += len(data)


def _pieces(data: bytes, cuts: list[int]) -> list[bytes]:
    return [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)])]


def _safe_parts(text: str) -> _Chunk:
    first = _FIRST_SAFE.search(text)
    if first is None:
        return _Chunk(text, None, "")
    last = _LAST_SAFE.search(text).start()
    return _Chunk(text[: first.start()], text[first.start() : last], text[last:])


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode_texts(
    docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "token_ids", exact_col: str | None = None
) -> DataFrame:
    """``docs`` with the column ``ids_col``: the tokens of each whole text, and
    on request ``exact_col``: whether they decode to that text.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file with a byte-level
    BPE vocabulary, on every machine.  No special tokens are added; their
    strings inside a text become those tokens.  A NULL text counts as empty
    and gives an empty array.  All rows and other columns are kept; columns that
    are already named like the new ones are replaced."""
    added = {ids_col: "array<int>"} | ({exact_col: "boolean"} if exact_col else {})
    kept = docs.drop(*added)
    position = kept.columns.index(text_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column(position), SLICE):
                ids = encoder.encode_slice(data, bounds)
                limits = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                columns = [pa.ListArray.from_arrays(limits, pa.array(np.concatenate(ids)))]
                if exact_col:
                    decode = encoder.vocabulary.decode
                    whole = data.tobytes()
                    columns.append(pa.array([decode(x) == whole[a:b] for x, a, b in zip(ids, bounds[:-1], bounds[1:])]))
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    new = [F.lit(None).cast(kind).alias(name) for name, kind in added.items()]
    return kept.mapInArrow(encoded, kept.select("*", *new).schema)


def decode_tokens(docs: DataFrame, tokenizer: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the column ``text_col``: the text of each row's tokens,
    special tokens included.  Bytes that are no UTF-8 become U+FFFD, and a NULL
    array gives an empty text.  A column that is already named ``text_col`` is
    replaced."""
    kept = docs.drop(text_col)
    position = kept.columns.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _encoder(tokenizer).vocabulary
        for batch in batches:
            lists = batch.column(position)
            limits = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False)
            texts = [
                vocabulary.decode(ids[a:b]).decode("utf-8", "replace") for a, b in zip(limits[:-1], limits[1:])
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return kept.mapInArrow(decoded, kept.select("*", F.lit(None).cast("string").alias(text_col)).schema)
