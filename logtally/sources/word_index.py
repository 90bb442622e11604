"""A word index beside the archive, so that a search opens only the files that can match.

The index says for each word which files hold it, in how many rows and of which day. It is sorted by
word, so a lookup reads few of its row groups. Files never change once written, so each is indexed
once. Entries of files that a newer version of the archive no longer has are ignored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import words
from logtally.sources.versions import DayTable

_INDEX = "word string, day date, file string, rows long"


def read_index(archive: DayTable, path: str) -> DataFrame:
    """``word, day, file, rows`` for the files of the newest version."""
    try:
        index = archive.spark.read.schema(_INDEX).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        index = archive.spark.createDataFrame([], _INDEX)
    return index.where(archive.holds(F.col("file")))


def index_new_files(archive: DayTable, path: str, text: str = "log_content") -> None:
    """Add the files to the index at ``path`` that it does not have yet.

    A row counts once for each of its words. A file without any word gets an entry with no word.
    """
    known = read_index(archive, path).select("file").distinct()
    rows = archive.read().join(known, "file", "left_anti")
    found = F.explode_outer(F.array_distinct(words(F.col(text))))
    counts = rows.select("day", "file", found.alias("word")).groupBy("word", "day", "file").agg(F.count("*").alias("rows"))
    counts.repartitionByRange("word", "file").sortWithinPartitions("word", "file").select(
        "word", "day", "file", "rows"
    ).write.mode("append").parquet(path)


def search(archive: DayTable, path: str, *terms: str, text: str = "log_content") -> DataFrame:
    """All archive rows that hold every one of the words ``terms``, ignoring case.

    Only files that hold all of them are opened. Files that are not indexed yet are not searched.
    """
    wanted = words(F.array_join(F.array(*map(F.lit, terms)), " "))
    wanted = archive.spark.range(1).select(F.array_distinct(wanted)).first()[0]
    if not wanted:
        raise ValueError("a search needs at least one word")
    files = read_index(archive, path).where(F.col("word").isin(wanted)).groupBy("file").agg(F.count("*").alias("found"))
    # One name for each file to open, which the scan needs on the driver anyway.
    names = [row.file for row in files.where(F.col("found") == len(wanted)).select("file").collect()]
    held = words(F.col(text))
    return archive.read(names).where(F.size(F.array_except(F.array(*map(F.lit, wanted)), held)) == 0).drop("file")
