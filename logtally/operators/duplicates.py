"""Finding repeated values without shuffling every full value.

Repeats are found in two passes. The first groups rows by a 64-bit hash of
the compared columns, which moves 16 bytes per row through the exchange and
finds the few hashes seen more than once. Only rows with such a hash are then
grouped by their exact values, so the result is exact while most of the data
never crosses the network in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so (a, null) and (null, a) would collide; the
    # null flags keep those apart (collisions only cost work, not accuracy).
    flags = F.concat_ws("", *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(*[F.col(c) for c in columns], flags)


def repeated_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose compared columns hash like at least one other row."""
    hashed = df.withColumn("_h", _row_hash(columns))
    multi = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_h")
    return hashed.join(multi, "_h", "left_semi").drop("_h")


def repeated_groups(
    df: DataFrame, columns: Sequence[str], aggs: Sequence[Column] = ()
) -> DataFrame:
    """One row per distinct combination of ``columns`` seen at least twice.

    Nulls equal nulls. Returns the columns, ``copies`` and any extra ``aggs``.
    """
    groups = repeated_candidates(df, columns).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("copies"), *aggs
    )
    return groups.where(F.col("copies") > 1)
