"""Tables kept as numbered versions, each visible only once it is whole.

A version's rows are written to a folder of their own; a one-row commit record
follows when they are all there. Readers go by the commit records, so what a
stopped write left behind is never read, and the next write replaces it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("version long").parquet(f"{root}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The newest committed version (less than ``below`` when given); None for a table that has none."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    if below is not None:
        commits = commits.where(F.col("version") < below)
    return commits.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, root: str, version: int, schema: StructType | str) -> DataFrame:
    """The rows of one committed version."""
    return spark.read.schema(schema).parquet(f"{root}/data/version={version}")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest committed version, with the columns they were written with."""
    version = committed_version(spark, root)
    if version is None:
        raise ValueError(f"no table has been written to {root}")
    return spark.read.parquet(f"{root}/data/version={version}")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write a version's rows, then record it.

    A committed version never changes, so a step that is repeated after a
    failure may write its version again: that does nothing.
    """
    commits = _commits(df.sparkSession, root)
    if commits is not None and commits.where(F.col("version") == version).take(1):
        return
    df.write.mode("overwrite").parquet(f"{root}/data/version={version}")
    df.sparkSession.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("append").parquet(
        f"{root}/commits"
    )
