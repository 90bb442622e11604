"""A Merkle manifest of a corpus, with a proof for every document.

Every document is a leaf. The leaves of a language, in order of ``doc_id``, are
hashed in runs of eight until one hash is left, the language's subroot. The
subroots, in order of language, are hashed the same way into the root. Who knows
the root can check one document with its proof: the hashes beside the document's
own on the way up, eight to a run.

Proofs come from pointer jumping. Every node above the leaves points to its
parent and holds one step, the hashes left and right of its own. A self-join
appends to each node the steps of the node it points to, and takes over that
node's pointer, so each round doubles the distance and a tree of any height needs
only the logarithm of it in rounds. Leaves of one run share everything above
their run, so they take the run's finished steps at the end.

In a round that jumps ``d`` levels, only nodes above level ``d`` can be pointed
to. Their number shrinks as fast as the nodes that share one of them grow: once
many nodes share an ancestor, the table of ancestors is small enough to broadcast.
It is written first, so that Spark knows its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.session import materialize

#: Nodes hashed into one parent.
FANOUT = 8
#: What a leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's columns, each with its length in bytes; a null counts as ``-``.

    ``changed`` replaces columns by other expressions.
    """
    def sized(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[sized(changed.get(name, F.col(name))) for name in LEAF_COLUMNS]), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The hash at the end of ``steps`` for a node with the hash ``digest``."""
    return F.aggregate(
        steps, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256)
    )


def dataset_manifest(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, leaf, subroot, root, steps`` and the columns ``keep`` of every row of ``documents``.

    ``fold("leaf", "steps")`` gives ``root``. A step holds the joined hashes
    ``before`` and ``after`` the node's own in its run; both are empty when the
    run has one node. A language with one document has no steps of its own, and
    its leaf is its subroot.

    Rows that share a ``doc_id`` in a language follow each other in the order of
    their leaves; rows without one come first, as does the null language. An
    empty table gives no rows.
    """
    leaves = documents.select(
        "doc_id", "lang", leaf_digest().alias("digest"), F.struct("doc_id", *keep).alias("node")
    )
    runs = _runs(_places(materialize(leaves, "manifest-leaves")), 1, "language")
    links, subroots, level = _levels(runs, 1, "language")
    subroots = subroots.select(
        F.lit(0).alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).alias("pos"),
        F.count("*").over(Window.partitionBy()).alias("n"), "digest", "node", F.col("tree").alias("language"),
    )
    subroots = materialize(subroots, "manifest-subroots")
    more, _, level = _levels(subroots.drop("language"), level, "corpus")
    paths = _jump(documents.sparkSession, links + more, level)

    no_steps = F.array().cast(_STEPS)
    tops = subroots.join(paths, "node", "left").select(
        F.col("language").alias("tree"), F.col("digest").alias("subroot"),
        fold(F.col("digest"), F.coalesce("steps", no_steps)).alias("root"),
    )
    above = runs.join(paths.withColumnRenamed("steps", "above"), "node", "left")
    found = above.select("tree", "above", F.inline("members")).join(materialize(tops, "manifest-roots"), "tree")
    return found.select(
        "node.doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.concat("steps", F.coalesce("above", no_steps)).alias("steps"), *[f"node.{name}" for name in keep],
    )


def _places(leaves: DataFrame) -> DataFrame:
    """Add ``tree`` (number of the language), ``n`` (documents in it) and ``pos`` (place among them).

    Rows are sorted over all tasks; counts per task and language give the places.
    """
    key = ["lang", "doc_id", "digest"]
    in_order = leaves.repartitionByRange(*key).sortWithinPartitions(*key)
    rows = materialize(in_order.withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("task", F.shiftright("place", 33))
    earlier = Window.partitionBy("lang").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("lang", "task").agg(F.min("place").alias("first"), F.count("*").alias("size")).select(
        F.col("lang").alias("_lang"), F.col("task").alias("_task"), "first",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy("lang")).alias("n"),
        F.dense_rank().over(Window.orderBy("lang")).alias("tree"),
    )
    same = (F.col("task") == F.col("_task")) & F.col("lang").eqNullSafe(F.col("_lang"))
    return rows.join(materialize(parts, "manifest-languages"), same).select(
        "tree", "n", (F.col("place") - F.col("first") + F.col("before")).alias("pos"), "digest", "node"
    )


def _runs(nodes: DataFrame, level: int, trees: str) -> DataFrame:
    """Gather ``nodes`` (``tree, n, pos, digest, node``) in runs of eight and hash each run.

    A run is a node of ``level``. Its ``members`` hold their steps. A node that is
    alone in its tree keeps its hash and needs no step.
    """
    digests, alone = F.col("digests"), F.col("size") == 1

    def with_steps(member: Column, i: Column) -> Column:
        before = F.array_join(F.slice(digests, F.lit(1), i), "")
        after = F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "")
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        return F.struct(member["node"].alias("node"), member["digest"].alias("digest"),
                        F.when(~alone, step).otherwise(F.array().cast(_STEPS)).alias("steps"))

    grouped = nodes.groupBy("tree", F.col("n").alias("size"), F.floor(F.col("pos") / FANOUT).alias("pos")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "digest", "node"))).alias("members")
    ).withColumn("digests", F.col("members.digest"))
    return materialize(grouped.select(
        "tree", F.ceil(F.col("size") / FANOUT).alias("n"), "pos", F.lit(level).alias("level"),
        F.concat_ws("/", F.lit(trees), "tree", F.lit(level), "pos").alias("node"),
        F.when(alone, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
        F.transform("members", with_steps).alias("members"),
    ), "manifest-level")


def _levels(nodes: DataFrame, level: int, trees: str) -> tuple[list[DataFrame], DataFrame, int]:
    """Build the trees above ``nodes``.

    Returns the links ``node, level, parent, steps`` of each level, the top node of each
    tree, and the highest level.
    """
    links, tops = [], []
    widest = nodes.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        tops.append(nodes.where(F.col("n") == 1))
        runs = _runs(nodes.where(F.col("n") > 1), level + 1, trees)
        links.append(runs.select(F.lit(level).alias("level"), F.col("node").alias("parent"), F.inline("members"))
                     .drop("digest"))
        nodes, level, widest = runs, level + 1, -(-widest // FANOUT)
    columns = ["tree", "n", "pos", "digest", "node"]
    return links, reduce(DataFrame.union, [top.select(columns) for top in [*tops, nodes]]), level


def _jump(spark: SparkSession, links: list[DataFrame], height: int) -> DataFrame:
    """``node, steps``: the steps from every linked node up to the root."""
    if not links:
        return spark.createDataFrame([], f"node string, steps {_STEPS}")
    paths = materialize(
        reduce(DataFrame.union, [link.select("level", "node", "parent", "steps") for link in links]), "manifest-paths"
    )
    distance = 1
    while distance < height - 1:
        ancestors = materialize(paths.where(F.col("level") > distance).select(
            F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("steps").alias("more")
        ), "manifest-ancestors")
        paths = materialize(paths.join(ancestors, "parent", "left").select(
            "level", "node", F.col("next").alias("parent"),
            F.concat("steps", F.coalesce("more", F.array().cast(_STEPS))).alias("steps"),
        ), "manifest-paths")
        distance *= 2
    return paths.select("node", "steps")
