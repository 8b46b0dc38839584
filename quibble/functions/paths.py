"""Expressions over object paths of the landing area.

Landed objects are laid out as ``raw/<source>/<load date>/<shard>/<file>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segment(path: Column, index: int) -> Column:
    """The 1-based ``index``-th segment of a ``/``-separated path, NULL if it
    has fewer."""
    return F.try_element_at(F.split(path, "/", -1), F.lit(index))


def base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Lower-cased text after the last ``.`` of the base name, NULL if none."""
    name = base_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


def decoded_file_name(path: Column) -> Column:
    """Base name of a file URI with percent escapes decoded (a literal ``+``
    is kept as a plus sign)."""
    return F.url_decode(F.replace(base_name(path), F.lit("+"), F.lit("%2B")))
