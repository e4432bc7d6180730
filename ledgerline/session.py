"""Session settings the jobs are tuned for.

On a cluster the platform builds the session; ``configure`` only applies
the settings these jobs rely on (adaptive execution with skew-join
splitting, UTC session time, Arrow transfer for the pricing stages) and
leaves everything the platform already set alone. ``local_session`` builds
a single-machine session for tests and timing runs.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins broadcast a side that Spark measures or estimates to be at most this large, and shuffle beyond it.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that the session does not set yet."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, scratch: str | None = None) -> SparkSession:
    """A local session with the web UI off and its own scratch folders.

    ``spark.checkpoint.dir`` is set only here, for local runs; on a cluster
    the shared folder comes from the cluster's own settings.
    """
    scratch = scratch or tempfile.mkdtemp(prefix="ledgerline-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgerline")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.local.dir", f"{scratch}/local")
    )
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark


def ship_by_value(*modules) -> None:
    """Send the code of ``modules`` with each Python task instead of importing it on the workers.

    The pricing stages run library functions inside Arrow batches; pickling
    them by value means executors need only PySpark and NumPy installed, not
    this package.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
