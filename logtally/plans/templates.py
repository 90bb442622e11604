"""Log template mining: cluster multi-word contents into masked templates.

1. Split each content on white space; keep contents of two or more words.
   Words holding a digit (counters, ids, sizes) become the wildcard ``<*>``.
2. Group identical masked word sequences into clusters (a partial count per
   input partition, then one exchange).
3. Refine until stable: clusters of the same length that agree everywhere
   except one position, where at least ``min_variants`` different words
   occur, merge into one template with ``<*>`` at that position. Fewer variants
   (``up`` and ``down``) may well be different messages. At least half of a
   template's words stay, so unrelated short messages never merge. Each round
   works on the cluster table (one row per template, far fewer than
   messages), merges at most one position per template, and is written to
   the shared checkpoint folder to cut the lineage. Templates are compared by
   hashes of their words, so a long message takes no more room for each of its
   words than a short one. A merge only adds wildcards, so the loop ends within
   as many rounds as the longest template has words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.tokens import tokens
from logtally.plans.inputs import tables, topic_events
from logtally.session import materialize

WILDCARD = "<*>"


def _mask(words) -> Column:
    return F.transform(words, lambda w: F.when(w.rlike(r"\d"), F.lit(WILDCARD)).otherwise(w))


def initial_clusters(contents: DataFrame) -> DataFrame:
    """Masked word sequences of multi-word contents: template, messages, example."""
    words = contents.select(F.col("content"), tokens(F.col("content")).alias("words"))
    multi = words.where(F.size("words") >= 2)
    return multi.groupBy(_mask(F.col("words")).alias("template")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("content").alias("example")
    )


def _place(position: Column, word: Column) -> Column:
    """Two 64-bit hashes of a word at its position."""
    return F.struct(F.xxhash64(position, word).alias("a"), F.xxhash64(word, position).alias("b"))


def _xor(x: Column, y: Column) -> Column:
    return F.struct(x["a"].bitwiseXOR(y["a"]).alias("a"), x["b"].bitwiseXOR(y["b"]).alias("b"))


def with_halves(clusters: DataFrame) -> DataFrame:
    """Add ``words`` and ``wildcards`` (how many) and a hash of each half of the template, ``front`` and ``back``.

    The hash is the XOR over the words at their positions, so another XOR takes a word out again.
    """
    places = F.transform("template", lambda word, i: _place(i, word))
    nothing = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    words = F.size("template")
    middle = F.floor(words / 2).cast("int")
    return clusters.select(
        "template", "messages", "example", words.alias("words"),
        F.size(F.filter("template", lambda w: w == WILDCARD)).alias("wildcards"),
        F.aggregate(F.slice(places, F.lit(1), middle), nothing, _xor).alias("front"),
        F.aggregate(F.slice(places, middle + 1, words - middle), nothing, _xor).alias("back"),
    )


def merging_places(clusters: DataFrame, min_variants: int) -> DataFrame:
    """The templates that merge, named by ``front`` and ``back``, and the first position ``i`` where they do.

    Templates that differ in one position share the whole half without it. So only templates
    that share a half with enough others are compared, by the words of their other half.
    """
    halves = [F.struct(F.lit(name).alias("name"), F.col(name).alias("hash")) for name in ("front", "back")]
    sides = clusters.select("template", "words", "wildcards", "front", "back", F.explode(F.array(*halves)).alias("half"))
    shared = sides.groupBy("words", "half").count().where(F.col("count") >= min_variants).drop("count")
    near = sides.join(materialize(shared, "template_halves"), ["words", "half"], "left_semi")
    each = near.select(
        "words", "wildcards", "front", "back", F.col("half.name").alias("half"),
        F.posexplode("template").alias("i", "word"),
    )
    in_other_half = (F.col("half") == "front") == (F.col("i") >= F.floor(F.col("words") / 2))
    masked = F.col("wildcards") + (F.col("word") != WILDCARD).cast("int")
    places = each.where(in_other_half & (2 * masked <= F.col("words"))).select(
        "front", "back", "i",
        _xor(_xor(F.col("front"), F.col("back")), _place(F.col("i"), F.col("word"))).alias("rest"),
    )
    # Templates are distinct, so those with the same rest have different words at i.
    mergeable = places.groupBy("rest").count().where(F.col("count") >= min_variants).select("rest")
    chosen = places.join(materialize(mergeable, "template_rests"), "rest", "left_semi")
    return chosen.groupBy("front", "back").agg(F.min("i").alias("i"))


def merge(clusters: DataFrame, places: DataFrame) -> DataFrame:
    """Put the wildcard at each template's place in ``places`` and add up the templates that are now equal."""
    masked = F.transform("template", lambda w, j: F.when(j == F.col("i"), F.lit(WILDCARD)).otherwise(w))
    merged = clusters.join(places, ["front", "back"]).groupBy(masked.alias("template")).agg(
        F.sum("messages").cast("bigint").alias("messages"), F.min("example").alias("example")
    )
    # A template that others turn into merges with them, so the rest stays apart from the merged ones.
    return clusters.join(places, ["front", "back"], "left_anti").unionByName(with_halves(merged))


def mine_templates(contents: DataFrame, min_variants: int = 3) -> DataFrame:
    """Templates of ``contents`` (a ``content`` column) refined until no merge applies.

    Columns: template (words joined by spaces), words, messages, example.
    """
    clusters = materialize(with_halves(initial_clusters(contents)), "template_clusters")
    longest = clusters.agg(F.max("words")).first()[0] or 0
    for _ in range(longest):
        places = materialize(merging_places(clusters, min_variants), "template_places")
        if places.isEmpty():
            break
        clusters = materialize(merge(clusters, places), "template_clusters")
    return clusters.select(F.array_join("template", " ").alias("template"), "words", "messages", "example")


def log_template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Templates of the multi-word contents of the records topic and the archive."""
    t = tables(spark, folder)
    topic = topic_events(t).select("content")
    archive = t.log_archive.select(F.col("log_content").alias("content"))
    contents = topic.unionByName(archive).where(F.col("content").isNotNull())
    return mine_templates(contents)
