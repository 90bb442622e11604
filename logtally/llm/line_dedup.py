"""Drop lines that many documents share: menus, licence lines, boilerplate."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.session import materialize

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: outer white space and ASCII case aside."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    return F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` of every row of ``documents``.

    A line is dropped everywhere when at least ``min_documents`` rows hold a
    line with its key and the key has at least ``min_chars`` characters.
    Kept lines stay as they are and in order, joined by line feeds.

    Keys are compared by a 64-bit hash. Only hashes are exploded and
    shuffled; a line that half of all documents share is counted inside each
    task first. The texts themselves move once, to meet the positions of
    their dropped lines.

    A null or empty text is one empty line. Each row counts as a document,
    also when its ``doc_id`` is null or repeated. Other columns are ignored.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))

    def hash_of(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= min_chars, F.xxhash64(key))

    hashed = materialize(
        rows.select("doc_id", "text_hash", F.transform(F.split("text", "\n", -1), hash_of).alias("lines")),
        "line-hashes",
    )
    shared = materialize(
        hashed.select(F.explode(F.array_distinct("lines")).alias("line"))
        .where(F.col("line").isNotNull())
        .groupBy("line").count()
        .where(F.col("count") >= min_documents)
        .select("line"),
        "shared-lines",
    )
    dropped = (
        hashed.select("doc_id", "text_hash", F.posexplode("lines").alias("position", "line"))
        .join(shared, "line", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    joined = rows.alias("r").join(
        dropped.alias("d"),
        F.col("r.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("r.text_hash") == F.col("d.text_hash")),
        "left",
    )
    lines = joined.select("r.doc_id", "text", "dropped", F.split("text", "\n", -1).alias("lines"))
    return lines.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(_without(F.col("lines"), F.col("dropped")), "\n"))
        .alias("kept_text"),
    )


def _without(lines: Column, dropped: Column) -> Column:
    """The runs of lines between dropped positions (sorted, from 0), put together again."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(-1)), dropped)
    gaps = F.arrays_zip(starts.alias("after"), ends.alias("until"))
    return F.flatten(F.transform(
        gaps, lambda gap: F.slice(lines, gap["after"] + 2, gap["until"] - gap["after"] - 1)
    ))
