"""The operators of this package, applied to the tables of a folder.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns
one row per document (or page).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.decontamination import find_benchmark_passages
from logtally.llm.fingerprints import fingerprint_documents
from logtally.llm.language import identify_languages
from logtally.llm.line_dedup import drop_shared_lines
from logtally.llm.mixing import mix_sources
from logtally.llm.near_duplicates import near_duplicates
from logtally.llm.outliers import judge_quality
from logtally.llm.personal_data import KINDS, find_personal_data
from logtally.llm.quality import score_quality
from logtally.llm.token_counts import count_tokens
from logtally.llm.token_files import read_tokens, write_tokens
from logtally.llm.tokens import tokenizer_path
from logtally.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=512)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those dropped because ten documents share them, and a digest of the rest."""
    kept = drop_shared_lines(_table(spark, tables_dir, "documents"), min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, read them back and digest each document's ids."""
    path = fresh_dir(spark, "token-files")
    write_tokens(_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), budget_share=1.5, epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document by pairs of words, and the one document of it to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"), width=2, percent=80)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 13 words in a row of a benchmark item, and of which items."""
    documents, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    found = find_benchmark_passages(documents, benchmark, width=13, share=20)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fingerprint of every document, compared with an edited copy and with the next document."""
    return fingerprint_documents(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels.

    The quarter of the ids whose CRC-32 leaves 2 modulo 4 is held out for
    measuring and never learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), learn_from=~held_out
    )
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, ``lang`` attribute, address suffix and host."""
    pages = _table(spark, tables_dir, "pages")
    html = F.coalesce("html", F.lit(""))
    unseen = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
    evidence = pages.select(
        F.col("page_id").alias("id"), F.regexp_replace(html, unseen, " ").alias("text"),
        F.regexp_extract(html, r"""(?i)<html\b[^>]*\slang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("declared"),
        F.regexp_extract(host, r"[^.]*$", 0).alias("suffix"), host.alias("host"),
    )
    return identify_languages(evidence).withColumnRenamed("id", "page_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed-shape spans, and all spans."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    fixed = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select(
        "doc_id", *[count(k) for k in range(4)],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document, and whether it passes the fixed and the adaptive quality rules."""
    return judge_quality(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
