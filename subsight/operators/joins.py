"""Joins of a large table to a per-key table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.session import cut_lineage


def join_per_key(big: DataFrame, per_key: DataFrame, key: str, hot_keys: Sequence) -> DataFrame:
    """Left join of ``big`` to ``per_key`` (one row per key), whatever share of ``big`` a key holds.

    Rows of the few ``hot_keys`` are joined to a broadcast of only those keys' rows; all others take
    an ordinary join. No task thus receives all rows of a hot key. ``per_key`` is stored first, as
    both joins read it.
    """
    if not hot_keys:
        return big.join(per_key, key, "left")
    per_key = cut_lineage(per_key)
    is_hot = F.coalesce(F.col(key).isin(list(hot_keys)), F.lit(False))
    hot = big.where(is_hot).join(F.broadcast(per_key.where(is_hot)), key, "left")
    return hot.unionByName(big.where(~is_hot).join(per_key.where(~is_hot), key, "left"))
