"""Tables by day that change without ever being half changed.

An archive only grows until rows must be repaired or expire. Rewriting it in place
would show readers a table in pieces, and a job that breaks off would leave one. So
changed days are written to a new folder, and one small file then names the folder
of every day. That file is the new version: until it is there, readers see the old one.

======================== ====================================================
``data/part=ID/day=D/``  rows of one day, written by one change
``beside/ID/``           a side table that was saved with a change
``log/``                 one file a version: the folders that belong to it
======================== ====================================================

Days that a change does not touch keep their folders, so its cost follows the days it
touches, not the table. Folders of old versions stay until the owner of the table
removes them. One job at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

_LOG = "version long, kind string, day date, folder string"
_ROWS = "rows"
# A row that every version has, so that one without any days counts as well.
_VERSION = "version"


class DayTable:
    """A table below ``root`` whose rows have the columns ``schema`` and a ``day``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = StructType([*schema.fields, StructField("day", DateType())])

    def _log(self) -> DataFrame:
        """The folders of the newest version; no rows before the first one."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)
        newest = log.agg(F.max("version")).first()[0]
        return log.where(F.col("version") == F.lit(newest))

    def version(self) -> int:
        """Number of the newest version; 0 for a table that was never written."""
        return self._log().agg(F.max("version")).first()[0] or 0

    def _read(self, kind: str) -> list[str]:
        # One folder a day (or a change), so the list is short however large the table is.
        return [row.folder for row in self._log().where(F.col("kind") == kind).select("folder").collect()]

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """All rows of the newest version, with the ``file`` that holds each.

        Filters on ``day`` open only the folders of those days. With ``files``, only these are read.
        """
        folders = self._read(_ROWS) if files is None else files
        if not folders:
            return self.spark.createDataFrame([], self.schema).withColumn("file", F.lit(None).cast("string"))
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*folders).select(*self.schema.names, F.col("_metadata.file_path").alias("file"))

    def holds(self, file: Column) -> Column:
        """True for a ``file`` of the newest version, false for one that was replaced since."""
        folders = [folder.removeprefix(f"{self.root}/data/") for folder in self._read(_ROWS)]
        return F.regexp_extract(file, "/(part=[0-9a-f]+/day=[^/]+)/[^/]*$", 1).isin(folders)

    def beside(self, name: str, schema: StructType | str) -> DataFrame:
        """Everything that changes saved as the side table ``name``."""
        folders = self._read(name)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, days: Column, beside: dict[str, DataFrame] | None = None) -> int:
        """Make a new version in which ``rows`` take the place of all days that ``days`` is true for.

        ``days`` is a condition on the column ``day``. ``rows`` may be computed from the
        newest version itself. The tables ``beside`` are saved before the change takes effect, and
        belong to the table only once it does. So a change that breaks off can be made again.
        Returns the new version's number.
        """
        log = self._log()
        replaced = (F.col("kind") == _ROWS) & F.coalesce(days, F.lit(False))
        kept = log.where((F.col("kind") != _VERSION) & ~replaced)
        added = [(_VERSION, None, None)]
        for name, table in (beside or {}).items():
            folder = f"{self.root}/beside/{uuid.uuid4().hex}"
            table.write.parquet(folder)
            added.append((name, None, folder))
        folder = f"{self.root}/data/part={uuid.uuid4().hex}"
        rows.select(self.schema.names).hint("rebalance", "day").write.partitionBy("day").parquet(folder)
        added += [(_ROWS, day, f"{folder}/day={day or '__HIVE_DEFAULT_PARTITION__'}") for day in self._days(folder)]
        version = self.version() + 1
        new = self.spark.createDataFrame(added, "kind string, day date, folder string")
        self._commit(kept.select("kind", "day", "folder").unionByName(new).select(F.lit(version).alias("version"), "*"))
        return version

    def _days(self, folder: str) -> list:
        """The days written to ``folder``, from the folders' names alone."""
        written = self.spark.read.schema(self.schema).parquet(folder)
        return [row.day for row in written.select("day").distinct().collect()]

    def _commit(self, log: DataFrame) -> None:
        """Add one file to the log: it is there as a whole or not at all."""
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
