"""A watched directory of text log files, read whole so lines keep their numbers.

Files are read with ``wholetext`` (one row per file; the generator rolls files
at about 200 KB) and split on ``\\n`` only, so a trailing ``\\r`` stays part of
its line and every line gets its 1-based number. Spark's file source skips
names starting with ``_`` or ``.`` and does not descend into subfolders, so
files still being written in ``logs/inner/`` are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_file_lines(files: DataFrame) -> DataFrame:
    """``path, modified_at, value`` (whole file) to one row per line.

    Output: path, modified_at, line_no (1-based), value. A final newline
    ends the last line rather than starting an empty one, and an empty file
    has no lines. The split runs once per file; nothing else in the
    projection reads the whole file, because expressions beside the explode
    are evaluated once per output line.
    """
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    pieces = files.where(text != "").select(
        "path", "modified_at", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    )
    return pieces.select(
        "path", "modified_at", (F.col("pos") + 1).cast("int").alias("line_no"), F.col("line").alias("value")
    )


def read_log_dir(
    spark: SparkSession,
    path: str,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of the log files directly in ``path``: path, modified_at, line_no, value.

    As a stream, new files are taken in modification-time order and each is
    read once; the query's checkpoint remembers the files already read, so a
    restart resumes after them.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("wholetext", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        "value",
    )
    return split_file_lines(files)
