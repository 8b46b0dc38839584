"""Reproducible Bernoulli sampling.

``DataFrame.sample`` draws from a per-partition random stream, so the same
seed gives another sample when the input arrives in another partitioning
(after a shuffle, on another cluster size).  Here each row's draw is a hash of
the seed and the row's own values, so it depends on nothing else and the
sample is the same wherever and however often it runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RESOLUTION = 1 << 52


def uniform_draw(columns: Sequence[str], seed: int):
    """A value in [0, 1) that is a fixed function of ``seed`` and the row's
    ``columns``."""
    hashed = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(hashed, F.lit(_RESOLUTION)).cast("double") / float(_RESOLUTION)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, reproducibly for a seed."""
    columns = list(columns or df.columns)
    return df.where(uniform_draw(columns, seed) < fraction)
