"""Landing jobs: idempotent upserts, single-partition overwrites and the streaming counts."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerline.sources.schemas import TRACKING_LOG
from ledgerline.sources.versions import committed_version
from ledgerline.plans import acquisition, book, ingest
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingInputs
from ledgerline.sources.schemas import LOAN_ORDERS
from ledgerline.sources.sinks import overwrite_partition
from ledgerline.sources.tables import read_table
from ledgerline.streaming import activations


def _rows(df):
    return sorted(tuple(r) for r in df.select(*LOAN_ORDERS.fieldNames()).collect())


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    rows = read_table(spark, sf001, "loan_orders").where(F.col("dt") == DEFAULT_PARAMS.run_dt)
    first, second = rows.where(F.col("id") % 2 == 0), rows.where(F.col("id") % 2 == 1)
    late, early = rows.where(F.col("time_updated") % 2 == 0), rows.where(F.col("time_updated") % 2 == 1)
    once = _rows(ingest.upsert_orders(spark, rows, tempfile.mkdtemp(prefix="state-")))
    root = tempfile.mkdtemp(prefix="state-")
    ingest.upsert_orders(spark, rows, root)
    twice = _rows(ingest.upsert_orders(spark, rows, root))
    root = tempfile.mkdtemp(prefix="state-")
    ingest.upsert_orders(spark, second, root)
    halves = _rows(ingest.upsert_orders(spark, first, root))
    root = tempfile.mkdtemp(prefix="state-")
    ingest.upsert_orders(spark, late, root)
    mixed = _rows(ingest.upsert_orders(spark, early, root))
    assert once == twice == halves == mixed
    assert len(once) == rows.select("id").distinct().count()


def test_overwrite_partition_leaves_other_days(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    overwrite_partition(spark.createDataFrame([(1,)], "x int"), root, "dt", "20210330")
    overwrite_partition(spark.createDataFrame([(2,)], "x int"), root, "dt", "20210331")
    overwrite_partition(spark.createDataFrame([(3,)], "x int"), root, "dt", "20210331")
    overwrite_partition(spark.createDataFrame([], "x int"), root, "dt", "20210329")
    got = sorted(tuple(r) for r in spark.read.parquet(root).collect())
    assert got == [(1, 20210330), (3, 20210331)]


def test_rejected_orders_carry_a_reason(spark, odd_dir):
    clean, rejected = ingest.validated_orders(spark, odd_dir, ingest.DEFAULT_INGEST)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert clean.groupBy("id").count().where("count > 1").count() == 0


def test_stream_counts_equal_the_batch_counts(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-")
    streamed = activations.run_activation_stream(
        spark, f"{sf001}/tracking_log.parquet", f"{out}/result", f"{out}/checkpoint"
    )
    again = activations.run_activation_stream(
        spark, f"{sf001}/tracking_log.parquet", f"{out}/result", f"{out}/checkpoint"
    )
    inp = LendingInputs(spark, sf001)
    app = acquisition.classified_app_activations(inp, run_day_cut=False)
    counted = F.sum(F.when(F.col("channel") == DEFAULT_PARAMS.partner_channel, 0).otherwise(1)).cast("long")
    batch = app.groupBy("day", "category", "channel", "app").agg(counted.alias("active_num"))
    want = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in streamed.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want


def test_stream_restart_neither_loses_nor_double_counts(spark, sf001):
    log = spark.read.parquet(f"{sf001}/tracking_log.parquet")
    work = tempfile.mkdtemp(prefix="stream-restart-")
    folder = f"{work}/log"
    # The log arrives by arrival day in two drops, then a few redelivered copies arrive again.
    log.where(F.col("dt") <= "20200630").write.parquet(f"{folder}/drop=1")
    inp = LendingInputs(spark, sf001)
    first = activations.run_activation_stream(spark, folder, f"{work}/result", f"{work}/checkpoint")
    assert first.count() > 0
    log.where(F.col("dt") > "20200630").write.parquet(f"{folder}/drop=2")
    log.where((F.col("dt") > "20210301") & (F.col("event_type") == "app_activation")).limit(50).write.parquet(
        f"{folder}/drop=3"
    )
    final = activations.run_activation_stream(spark, folder, f"{work}/result", f"{work}/checkpoint")
    app = acquisition.classified_app_activations(inp, run_day_cut=False)
    counted = F.sum(F.when(F.col("channel") == DEFAULT_PARAMS.partner_channel, 0).otherwise(1)).cast("long")
    want = sorted(tuple(r) for r in app.groupBy("day", "category", "channel", "app").agg(counted.alias("active_num")).collect())
    assert sorted(tuple(r) for r in final.collect()) == want


def test_interrupted_merge_stays_invisible(spark, sf001):
    rows = read_table(spark, sf001, "loan_orders").where(F.col("dt") == DEFAULT_PARAMS.run_dt)
    root = tempfile.mkdtemp(prefix="state-")
    first = _rows(ingest.upsert_orders(spark, rows, root))
    # A stopped merge has left some of the next version's files in place, but no commit record.
    rows.limit(5).write.parquet(f"{root}/data/version=1")
    assert committed_version(spark, root) == 0
    assert _rows(ingest.read_state(spark, root)) == first
    assert _rows(ingest.upsert_orders(spark, rows, root)) == first
    assert committed_version(spark, root) == 1


def _activation(log_id, at):
    """An app activation made up for the test, created at a UTC+8 wall-clock time."""
    ms = int(datetime.fromisoformat(f"{at}+08:00").timestamp() * 1000)
    return Row(event_type="app_activation", log_id=log_id, time_created=ms, time_first_access=ms, channel="c1",
               sdk_type=DEFAULT_PARAMS.app1_codes[0], dt=at[:10].replace("-", ""))


def test_stream_counts_late_events_and_a_new_checkpoint_starts_anew(spark):
    work = tempfile.mkdtemp(prefix="stream-late-")

    def drop(name, *events):
        rows = spark.createDataFrame(events)
        columns = [F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in TRACKING_LOG.fields]
        rows.select(*columns).write.parquet(f"{work}/log/{name}")

    def counts(checkpoint):
        got = activations.run_activation_stream(spark, f"{work}/log", f"{work}/result", f"{work}/{checkpoint}")
        return {str(r.day): r.active_num for r in got.collect()}

    drop("a", _activation(1, "2021-01-31T22:10:00"))
    counts("one")
    drop("b", _activation(2, "2021-01-01T00:10:00"))
    assert counts("one") == {"2021-01-31": 1, "2021-01-01": 1}
    drop("c", _activation(3, "2021-01-31T10:00:00"))
    assert counts("two") == {"2021-01-31": 2, "2021-01-01": 1}


def test_quotes_from_csv_equal_those_from_the_table(spark, sf001, tmp_path):
    quotes = spark.read.parquet(f"{sf001}/market_quotes.parquet")
    quotes.write.option("header", True).csv(f"{tmp_path}/quotes")
    from_table = book.quote_ingest(spark, sf001, root=f"{tmp_path}/a")
    from_csv = book.quote_ingest(spark, sf001, root=f"{tmp_path}/b", csv_path=f"{tmp_path}/quotes")
    assert from_csv.count() == from_table.count() > 0
    assert from_csv.exceptAll(from_table).count() == 0
