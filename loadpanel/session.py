"""Spark session defaults for the load-analytics jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "loadpanel",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and ANSI SQL on.

    On a cluster ``master`` is left unset so the launcher decides.  Adaptive
    query execution re-plans joins at run time (broadcasting a side only once
    its measured size is below ``spark.sql.autoBroadcastJoinThreshold``),
    coalesces small shuffle partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def stage_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``, which on a cluster
    is storage that every executor reaches.  Where it is unset, a folder in the
    session's warehouse is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stages").rstrip("/")


_made: list[str] = []


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new path for an intermediate table; :func:`release_stages` removes what was written there."""
    path = f"{stage_root(spark)}/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def save_stage(spark: SparkSession, df: DataFrame, name: str = "stage") -> DataFrame:
    """Write a stage as Parquet under the cluster's checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` (a lost executor re-reads the
    saved files instead of recomputing the stage), but the saved copy is
    columnar: later scans read only the columns they use and push filters
    into the reader.
    """
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table whose path came from :func:`scratch_dir`."""
    _made.remove(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def release_stages(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has saved so far.

    Call it once their results are written: DataFrames built on them can no
    longer be read.
    """
    for path in list(_made):
        remove_stage(spark, path)
