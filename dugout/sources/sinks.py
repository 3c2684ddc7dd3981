"""Publishing models: SQL views for staged and intermediate models, replaced tables for marts,
and the shared storage folder that written tables and checkpoints live in."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under its name without storing any rows."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(
    df: DataFrame,
    name: str,
    location: str | None = None,
    database: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Rebuild a table in full from ``df`` and return the table as read back.

    The write replaces any earlier version, so rerunning after a stop gives the
    same table. With ``location`` the files go to ``<location>/<name>``; without
    it they go to the catalog's warehouse folder.
    """
    spark = df.sparkSession
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    ident = f"`{database}`.`{name}`" if database else f"`{name}`"
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location is not None:
        writer = writer.option("path", f"{location.rstrip('/')}/{name}")
    writer.saveAsTable(ident)
    return spark.table(ident)


def warehouse_folder(spark: SparkSession, name: str) -> str:
    """A lasting folder for published tables, inside the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: the session's checkpoint directory.

    The directory the cluster names in ``spark.checkpoint.dir`` is used as it is.
    Only a local-mode session without one gets a fresh folder of its own, since
    there every task runs on the one machine; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="dugout-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared root for one run's written tables."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "work", codec: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet under a fresh folder of the shared root and read it back.

    Later reads scan the columnar copy (with column pruning and vectorised reads)
    instead of recomputing the plan, and a lost executor never sends the work
    back to the raw tables. ``codec`` compresses the copy in another way than the
    session's own.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path, compression=codec)
    return spark.read.parquet(path)
