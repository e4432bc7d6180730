"""Readers for the input tables.

Every table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
parts) and is read with its declared schema. Snapshot tables are narrowed to
one ``dt`` with a plain filter so that partition pruning (for ``dt=``
folders) or row-group pruning (for a ``dt`` column) applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """The location of one input table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, recursive: bool = False) -> DataFrame:
    """Read one input table with its declared schema.

    ``recursive`` reads every file below the table's folder, the way a
    log that lands in nested arrival folders is read. It turns partition
    discovery off, so ``dt`` must be a column of the files in that case.
    """
    reader = spark.read.schema(TABLES[name])
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(table_path(data_dir, name))


def snapshot(spark: SparkSession, data_dir: str, name: str, dt: str) -> DataFrame:
    """One day's full snapshot of a table (``dt`` as ``yyyyMMdd`` text)."""
    return read_table(spark, data_dir, name).where(F.col("dt") == F.lit(dt))


def arrival_day(name: str) -> Column:
    """The day (``yyyyMMdd``) in the folders below a table's own that a file lies in; empty without one.

    Folders may be named ``20210331``, ``dt=20210331`` or ``2021/03/31``.
    """
    folders = rf"/{name}\.parquet/(?:.*/)?(?:dt=)?(\d{{4}})/?(\d{{2}})/?(\d{{2}})/"
    return F.concat(*[F.regexp_extract("_metadata.file_path", folders, k) for k in (1, 2, 3)])


def log_after(spark: SparkSession, data_dir: str, name: str, after: str | None = None) -> DataFrame:
    """A whole append-only log, or only its days strictly after one.

    The log may land in nested arrival folders. Those of earlier days are
    skipped by their path, before any of their files is opened; files that hold
    no ``dt`` take it from there.
    """
    df = read_table(spark, data_dir, name, recursive=True)
    day = arrival_day(name)
    if after is not None:
        df = df.where((day == "") | (day > F.lit(after))).where(F.col("dt").isNull() | (F.col("dt") > F.lit(after)))
    return df.withColumn("dt", F.coalesce("dt", F.nullif(day, F.lit(""))))


def read_csv_table(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """Read a CSV export of a flat input table (closing quotes, the calendar) with its declared schema.

    Malformed fields become NULL (permissive mode) and are left to the
    job's own quarantine rules.
    """
    return spark.read.schema(TABLES[name]).option("header", header).option("mode", "PERMISSIVE").csv(path)
