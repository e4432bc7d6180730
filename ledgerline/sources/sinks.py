"""Writers for reports, partitions, quarantine tables and CSV exports.

Output locations are always passed in, or resolved from the session: the
``spark.ledgerline.output.dir`` setting when present, else the session's
warehouse folder. Both are shared storage on a cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.versions import committed_version, read_version, write_version

OUTPUT_SETTING = "spark.ledgerline.output.dir"
# Whether Spark deletes a query's shuffle files at its end, not at some later garbage collection of the driver.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        context = spark.sparkContext
        if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
            raise ValueError(f"set {OUTPUT_SETTING} to shared storage: {root} is a folder of the driver's machine")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The folder of one named output table under the output root."""
    return f"{(root or output_root(spark)).rstrip('/')}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage cuts.

    This is the folder the cluster names in ``spark.checkpoint.dir``. A
    session that names none falls back to ``_checkpoints`` under the output
    root (the warehouse, itself shared storage on a cluster), never to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{output_root(spark)}/_checkpoints"
    return root.rstrip("/")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` and return it as written.

    The rows go to a folder of their own, and a commit record written at the
    end makes them the table. Until then, and if the job is lost midway,
    ``versions.read_current`` gives the table as it was. Earlier versions stay
    for jobs that still read them; the storage's own rules may expire them.
    """
    before = committed_version(df.sparkSession, path)
    version = 0 if before is None else before + 1
    write_version(df, path, version)
    return read_version(df.sparkSession, path, version, df.schema)


def overwrite_partition(df: DataFrame, root: str, column: str, value: str) -> str:
    """Replace exactly one partition ``<root>/<column>=<value>`` and nothing else.

    Writing straight into the partition folder makes the overwrite static
    for that folder only: other days stay, an empty result leaves the day
    empty instead of keeping stale rows, and a rerun yields the same files.
    ``df`` must not carry the partition column.
    """
    path = f"{root.rstrip('/')}/{column}={value}"
    df.write.mode("overwrite").parquet(path)
    return path


def overwrite_touched_partitions(df: DataFrame, root: str, columns: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(root)
    )


def csv_export(df: DataFrame, path: str, headers: Sequence[str]) -> None:
    """Write UTF-8 CSV parts under display headers (one header per column)."""
    if len(headers) != len(df.columns):
        raise ValueError("one display header per column is required")
    (
        df.toDF(*headers)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def cut_lineage(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint folder and continue from the written copy.

    A job that reuses an intermediate result reads it back from shared
    storage as Parquet (one computation, columnar reads), so losing an
    executor does not force the lineage to be recomputed. Each call writes
    a new folder ``<spark.checkpoint.dir>/ledgerline/<name>-<uuid>``. Files
    shuffled for it go as soon as it is written, so that a job of many steps
    needs disk for one of them at a time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex}"
    _INTERMEDIATE.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


# Folders that ``cut_lineage`` has written in this process.
_INTERMEDIATE: list[str] = []


def discard_intermediates(spark: SparkSession) -> None:
    """Delete the intermediate tables of this process, once the results built on them are written or no longer needed."""
    while _INTERMEDIATE:
        _delete(spark, _INTERMEDIATE.pop())


def discard(table: DataFrame) -> None:
    """Delete one table that ``cut_lineage`` returned, once nothing reads it any more."""
    folders = {file.rsplit("/", 2)[-2] for file in table.inputFiles()}
    for path in [path for path in _INTERMEDIATE if path.rsplit("/", 1)[-1] in folders]:
        _INTERMEDIATE.remove(path)
        _delete(table.sparkSession, path)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
