"""Corpus preparation steps that keep, drop or repeat whole documents.

Each takes a table of documents and returns one with the same columns. A
document is a row: its key is ``doc_id`` together with the text, so null and
repeated ids do no harm. A table without rows stays empty.

Decisions are few and small next to the texts. They meet the documents in a
join on the key, which Spark broadcasts when the decisions are small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.decontamination import find_benchmark_passages
from logtally.llm.language import identify_languages
from logtally.llm.mixing import mix_sources
from logtally.llm.near_duplicates import near_duplicates
from logtally.session import materialize


def _keyed(documents: DataFrame) -> DataFrame:
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return documents.select(key.alias("doc_id"), *[c for c in documents.columns if c.lower() != "doc_id"])


def _without(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key (column ``doc_id``) is not in ``keys``."""
    gone = materialize(keys.select("doc_id").distinct(), "dropped-documents")
    id_, text_hash = F.col("gone.doc_id.id"), F.col("gone.doc_id.text_hash")
    same = F.xxhash64(F.coalesce("d.text", F.lit(""))) == text_hash
    return documents.alias("d").join(gone.alias("gone"), same & F.col("d.doc_id").eqNullSafe(id_), "left_anti")


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """Drop documents that are in none of the known languages, and those without a letter.

    The declared language is the column ``lang`` and the host is ``source``.
    """
    keyed = _keyed(documents)
    evidence = keyed.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"),
    )
    judged = identify_languages(evidence)
    return _without(documents, judged.where(~F.col("accepted")).withColumnRenamed("id", "doc_id"))


def keep_one_of_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its runs of five words.

    Rows equal in id and text are one document and stay once.
    """
    groups = near_duplicates(_keyed(documents), width=5, percent=80)
    return _without(documents, groups.where(~F.col("kept"))).dropDuplicates(["doc_id", "text"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items, 13 words in a row."""
    found = find_benchmark_passages(_keyed(documents), benchmark, width=13, share=20)
    return _without(documents, found.where("contaminated"))


def mix(documents: DataFrame) -> DataFrame:
    """Repeat or leave out documents so that their sources reach target weights.

    Rows equal in id and text are taken equally often.
    """
    taken = mix_sources(_keyed(documents)).where(F.col("copies") > 0)
    copies = materialize(
        taken.groupBy("doc_id").agg(F.max("copies").alias("copies"))
        .select("doc_id.id", "doc_id.text_hash", "copies"), "document-copies",
    )
    same = F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("c.text_hash")
    joined = documents.alias("d").join(copies.alias("c"), same & F.col("d.doc_id").eqNullSafe(F.col("c.id")))
    # The columns travel in a struct, so that no name of theirs can clash with the counter's.
    repeated = joined.select(F.struct("d.*").alias("document"), F.explode(F.sequence(F.lit(1), F.col("c.copies"))))
    return repeated.select("document.*")
