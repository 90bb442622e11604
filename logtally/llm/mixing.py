"""Mix the documents of many sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.sequence import chunked_prefix
from logtally.session import materialize

#: Rows that one chunk of an ordered sequence holds on average.
CHUNK_ROWS = 1 << 12


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, epochs: int) -> DataFrame:
    """``source, source_rank, source_size, target``: the words that each source gives.

    Sources take ``weights`` in turn, in code point order, null last, and
    share ``budget_share`` of all words. No target exceeds ``epochs`` times
    its source's size; what a full source leaves goes to the others by
    weight. This is water filling: sources fill up in the order of capacity
    per weight, and the common level is the highest that any prefix of full
    sources leaves for the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn(
        "source_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    turn = F.col("source_rank") % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    capacity = F.col("source_size") * epochs
    ranked = ranked.withColumn("weight", weight).withColumn("capacity", capacity)

    filling = Window.orderBy(F.col("capacity") / F.col("weight"), "source_rank")
    full = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * budget_share
    levels = ranked.withColumn("level", (budget - full) / open_weight)
    target = F.least(F.col("capacity").cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_rank", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, copies`` of every row.

    ``size`` counts the words between white space. Each source plays its
    documents in a shuffled order, up to ``epochs`` times. A document's
    virtual time is the source's words up to its middle divided by the
    source's target, so at any moment all sources are equally far. The mix is
    every document whose time comes before the total budget is used up. Whole
    documents are taken. One that lies mostly before the cut is in the mix, so
    a source misses its target by about half a document at most.
    ``copies`` says how often the mix takes the document and ``taken`` is
    that times ``size``.

    The order depends on ``doc_id`` and ``seed`` alone, so reruns agree. A
    null text has size 0. A null source is a source of its own. Rows with a
    null or repeated ``doc_id`` stay rows of their own; those that also share
    source and size may swap places. With no words at all nothing is taken.

    Running sums work chunk by chunk, so a source with a third of all rows
    is spread over many tasks; only the small columns are shuffled.
    """
    words = F.filter(F.split(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    sizes = materialize(
        documents.select(
            "doc_id", "source", F.size(words).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("place"),
        ),
        "document-sizes",
    )
    spark = sizes.sparkSession
    targets = materialize(source_targets(sizes, weights, budget_share, epochs), "source-targets")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0

    # Chunks are ranges of the shuffled order; their number follows the number of rows.
    bits = max(1, math.ceil(math.log2(max(1, sizes.count()) / CHUNK_ROWS + 1)))
    placed = sizes.alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))
    ).select("d.*", "source_rank", "source_size", "target")
    timed = chunked_prefix(
        placed, "size", "words_so_far", order=("place", "doc_id", "size"),
        chunk=(F.shiftright("place", 64 - bits),), partition=("source_rank",),
    )
    finish = [
        F.when(F.col("target") > 0,
               (F.col("words_so_far") - F.col("size") / 2 + F.col("source_size") * epoch) / F.col("target"))
        for epoch in range(epochs)
    ]
    timed = materialize(timed.withColumn("finish", F.array(*finish)), "finish-times")

    steps = 1 << bits
    last = _last_finish(timed, budget, steps)
    copies = F.size(F.filter("finish", lambda f: f <= F.lit(last)))
    return timed.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * copies).alias("taken"), copies.alias("copies"),
    )


def _last_finish(timed: DataFrame, budget: float, steps: int) -> float:
    """The latest finish time up to which all documents together fit the budget.

    Ranges of finish times are summed first; only the range in which the
    budget runs out is put in order.
    """
    plays = timed.select("size", F.explode("finish").alias("finish")).where(F.col("finish").isNotNull())
    plays = plays.withColumn("range", F.floor(F.col("finish") * steps))
    ranges = plays.groupBy("range").agg(F.sum("size").alias("words"))
    upto = Window.orderBy("range")
    ranges = ranges.withColumn("upto", F.sum("words").over(upto))
    cut = ranges.where(F.col("upto") > budget).orderBy("range").select("range", F.col("upto") - F.col("words")).first()
    if cut is None:
        return math.inf
    number, before = cut
    inside = plays.where(F.col("range") == number).groupBy("finish").agg(F.sum("size").alias("words"))
    fits = inside.withColumn("upto", F.sum("words").over(Window.orderBy("finish")) + before)
    last = fits.where(F.col("upto") <= budget).agg(F.max("finish")).first()[0]
    return last if last is not None else math.nextafter(number / steps, -math.inf)
