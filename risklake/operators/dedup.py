"""Keyed deduplication.

``keep_first`` ranks the rows of each key by a total order and keeps rank 1.  Spark plans a
``row_number() == 1`` filter as a WindowGroupLimit, which also runs before the shuffle, so a
hot key is cut to one row per input partition before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order`` (give a total order for repeatable results)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the last by ``order``."""
    desc = [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    return keep_first(df, keys, desc)


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key (NULL is a key like any other)."""
    return df.dropDuplicates(list(keys))
