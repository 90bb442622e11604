"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every id in ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest id that can be reached. Each round gives an
    id the smallest label among its neighbours and then the label of that
    label, so long chains shrink fast. Labels are written to the shared
    folder after each round; only the number of changed labels reaches the
    driver. An id with very many links is pre-aggregated in each task.
    """
    both = materialize(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links"
    )
    labels = materialize(
        both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
        .select("id", F.least("id", "m").alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        labels = materialize(
            closer.join(jump, "label", "left")
            .select("id", "old", F.least("label", "next").alias("component")),
            "labels",
        )
        if labels.where(F.col("old") != F.col("component")).isEmpty():
            return labels.select("id", "component")
