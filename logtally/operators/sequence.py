"""Order-dependent computations that stay parallel.

A plain ``Window.orderBy`` over a whole table, or over one large group, runs
in a single task. These helpers split the ordered sequence into chunks: they
aggregate each chunk, take the prefix over the (few) chunk aggregates, and
finish with a window inside each chunk. The result is exact, and no task sees
more than one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def chunked_prefix(
    df: DataFrame,
    value: str,
    out: str,
    order: Sequence[str],
    chunk: Sequence[Column],
    partition: Sequence[str] = (),
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` in ``order``.

    Rows are ordered by ``order`` within ``partition``. ``chunk`` expressions
    must never decrease along that order (for example the day of a minute,
    or a line number divided by a block size). With ``inclusive`` the row's
    own value is part of its prefix; otherwise only earlier rows are.
    A running sum over no rows is 0; a running max over no rows is null.
    """
    agg = F.sum if how == "sum" else F.max
    chunk_names = [f"_chunk{i}" for i in range(len(chunk))]
    d = df.select("*", *[c.alias(n) for c, n in zip(chunk, chunk_names)])
    keys = list(partition) + chunk_names

    per_chunk = d.groupBy(*keys).agg(agg(value).alias("_chunk_total"))
    earlier_chunks = Window.partitionBy(*partition).orderBy(*chunk_names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = per_chunk.select(*keys, agg("_chunk_total").over(earlier_chunks).alias("_before"))

    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_within", agg(value).over(within)).join(before, keys, "left")
    if how == "sum":
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
    else:
        total = F.greatest(F.col("_before"), F.col("_within"))
    return d.withColumn(out, total).drop(*chunk_names, "_before", "_within")


def previous_row(
    df: DataFrame,
    group: Sequence[str],
    seq: str,
    columns: Sequence[str],
    block: int = DEFAULT_BLOCK,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on row ``seq - 1`` of the group.

    ``seq`` holds consecutive integers within each group (line numbers).
    Inside a block of ``block`` sequence numbers a ``lag`` window finds the
    previous row; the first row of each block takes its predecessor from the
    last rows of the blocks (1/``block`` of all rows), joined on
    ``(group, seq)``. That side is small, so Spark broadcasts it when its
    measured size allows. A group of any size is spread over many tasks.
    """
    blk = F.floor(F.col(seq) / block)
    w = Window.partitionBy(*group, blk).orderBy(seq)
    lagged = df.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in columns])
    tails = df.where(F.pmod(F.col(seq), F.lit(block)) == block - 1).select(
        *group,
        (F.col(seq) + 1).alias(seq),
        *[F.col(c).alias(f"_tail_{c}") for c in columns],
    )
    joined = lagged.join(tails, list(group) + [seq], "left")
    out = joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"_lag_{c}"), F.col(f"_tail_{c}")).alias(f"{prefix}{c}") for c in columns],
    )
    return out
