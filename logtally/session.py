"""Session settings the jobs rely on, and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Log time text carries no zone; every job reads it as UTC wall-clock time,
    so window bounds and day boundaries do not depend on the host's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    Written tables, checkpoints and side tables live below it, so they
    survive the loss of any executor. ``spark.checkpoint.dir`` must be set;
    on a cluster it names a shared file system.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/logtally/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Used for small aggregated tables that several branches of a plan read:
    the input behind them is scanned and decoded once (one job, unlike an
    RDD checkpoint, which computes its input twice), the lineage is cut, a
    lost executor does not force a recomputation from the source, and the
    read-back carries exact size statistics for join planning.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
