"""Exact token counts of whole texts, without keeping the tokens.

A tokenizer looks at a text piece by piece and never joins text across the
start of white space after another character.  Texts are cut there, so a very
long text costs no more memory than a short one.  Pieces are gathered over a
slice of texts of equal size in bytes, each different piece is encoded once in
one batch call, and only lengths come back.  A worker process remembers the
lengths of pieces it has seen, up to a fixed number; with more than that it
starts again from the pieces at hand.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quibble.llm.hashing import text_slices

# White space as tokenizers see it: the control characters 1C to 1F, which
# Python counts as white space, are ordinary characters.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_WORD = re.compile(r"[\S\x1c-\x1f]+")
REMEMBERED = 600_000

#: The pieces of a text, each from the start of white space on.
split_words = _PIECE.findall


class PieceCounter:
    """Token counts of texts from the lengths of their pieces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = tokenizer.encode_batch_fast
        # Where white space leaves no tokens, pieces can do without it.
        self._pieces = (_PIECE if self._lengths([" \n\t "])[0] else _WORD).findall
        self._known: dict[str, int] = {}

    def _lengths(self, pieces: list[str]) -> list[int]:
        return [len(found) for found in self._encode(pieces, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        pieces = [self._pieces(text) for text in texts]
        here = set().union(*pieces)
        new = list(here.difference(self._known))
        if len(self._known) + len(new) > REMEMBERED:
            self._known = {piece: self._known[piece] for piece in here.intersection(self._known)}
        self._known.update(zip(new, self._lengths(new)))
        return [sum(map(self._known.__getitem__, found)) for found in pieces]


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row its id, ``n_bytes`` of the text in UTF-8 and ``n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on every machine.
    No begin, end or other special tokens are added; their strings inside a
    text count as the tokenizer takes them by default.  A NULL text counts as
    empty.  Repeated rows and rows without an id are all returned."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for first, end, _, bounds in text_slices(batch.column(1)):
                part = batch.slice(first, end - first)
                counts = counter.count(part.column(1).fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds)), pa.array(counts, pa.int64())],
                    ["id", "n_bytes", "n_tokens"],
                )

    counts = texts.mapInArrow(counted, f"id {id_type}, n_bytes long, n_tokens long")
    return counts.withColumnRenamed("id", id_col)
