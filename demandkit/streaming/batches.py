"""Tables that a stream keeps up to date: one full copy, and what the micro-batches since then changed.

A table is a folder ``<root>/<table>`` with a sub-folder per copy and per batch. Each is written whole under its own
number, so a replayed batch replaces what its first attempt left behind. A copy counts only once its number is
recorded, which is one small file; a run can stop anywhere and leave a readable table. Copies and batches before the
last recorded copy are not read any more, and may be removed by the storage's retention rules.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def last_copy(spark: SparkSession, root: str) -> int:
    """The number of the last batch that the full copies under ``root`` include, -1 before the first copy."""
    last = read_if_written(spark, f"{root}/copied", "batch long").agg(F.max("batch")).first()[0]
    return -1 if last is None else last


def last_change(spark: SparkSession, root: str, table: str) -> int:
    last = read_if_written(spark, f"{root}/{table}/changes", "batch long").agg(F.max("batch")).first()[0]
    return -1 if last is None else last


def read_rows(spark: SparkSession, root: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of the last full copy and of all batches after it, or only of those ``before`` a batch."""
    copy = last_copy(spark, root)
    later = F.col("batch") > copy
    if before is not None:
        later = later & (F.col("batch") < before)
    changes = read_if_written(spark, f"{root}/{table}/changes", f"{schema}, batch long").where(later).drop("batch")
    if copy < 0:
        return changes
    return spark.read.schema(schema).parquet(f"{root}/{table}/copy={copy}").unionByName(changes)


def write_changes(rows: DataFrame, root: str, table: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/{table}/changes/batch={batch}")


def read_changes(spark: SparkSession, root: str, table: str, schema: str, batch: int) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/{table}/changes/batch={batch}")


def write_copies(spark: SparkSession, root: str, tables: dict[str, DataFrame], batch: int) -> None:
    """Write full copies of all ``tables`` that include the batches through ``batch``, then record them together."""
    for table, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{root}/{table}/copy={batch}")
    spark.createDataFrame([(batch,)], "batch long").coalesce(1).write.mode("append").parquet(f"{root}/copied")
