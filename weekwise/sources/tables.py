"""Reading and writing the project's tables.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Derived tables are written as new snapshot folders under the session's shared
checkpoint folder (``spark.checkpoint.dir``), never over a table being read, and
read back so downstream steps start from stable files rather than a long lineage.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekwise.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of a data folder with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a (possibly partitioned) Parquet folder with a fixed schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written state: ``spark.checkpoint.dir``."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; the library needs a shared folder to write state")


def new_run_dir(spark: SparkSession, task: str) -> str:
    """A fresh folder for one run of a task, below the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/weekwise/{task}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_snapshot(
    df: DataFrame,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
    cluster_by: tuple[str, ...] = (),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back.

    Rows are first rebalanced on the partition column (or the first ``cluster_by``
    column): adaptive execution hashes them so each folder gets about one file,
    merges small outputs and splits a busy folder over several tasks, without an
    extra pass over the input. Within each file rows are sorted by ``cluster_by``
    so Parquet min/max statistics let readers skip files and row groups.
    Fails if ``path`` already exists, so a snapshot is never overwritten in place;
    with ``mode="append"`` the rows become further files of the table there.
    """
    spark = df.sparkSession
    out = df.select(*schema.fieldNames())
    spread = partition_by or (cluster_by[0] if cluster_by else None)
    if spread:
        out = out.hint("rebalance", spread)
    if cluster_by:
        out = out.sortWithinPartitions(*cluster_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return read_path(spark, path, schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows in a fixed schema: columns in order, cast to the declared types, missing ones NULL."""
    from pyspark.sql import functions as F

    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, created empty with ``schema`` first if it does not exist."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return read_path(spark, path, schema)


def append(df: DataFrame, path: str, schema: StructType) -> None:
    """Append rows (in the table's schema) as new files of the table at ``path``."""
    conform(df, schema).write.mode("append").parquet(path)
