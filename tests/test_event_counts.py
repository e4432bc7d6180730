"""Daily event counts take in late arrivals once, however often the update runs."""

from __future__ import annotations

import os

import pytest
from datetime import date

from ledgerline.plans import event_counts
from ledgerline.sources.schemas import TRACKING_LOG
from ledgerline.sources.tables import log_after
from ledgerline.sources.versions import committed_version, read_version, write_version

DAY_MS = 86_400_000


def test_late_events_are_added_once(spark, tmp_path):
    # Events made up for the test: (log_id, arrival day, days since 1970-01-01, channel).
    events = [("a", "20210228", 18_685, "x"), ("b", "20210301", 18_685, "x"), ("b", "20210301", 18_685, "x"),
              ("c", "20210302", 18_687, None), ("d", "20210228", 18_684, "y")]
    rows = [{f: None for f in TRACKING_LOG.fieldNames()} | {
        "log_id": ord(i), "dt": dt, "time_created": day * DAY_MS, "channel": c, "event_type": "offer"} for i, dt, day, c in events]
    log = spark.createDataFrame([tuple(r.values()) for r in rows], TRACKING_LOG)
    log.write.parquet(f"{tmp_path}/tracking_log.parquet")
    root = f"{tmp_path}/counts"
    write_version(event_counts.count_events(log.where("dt <= '20210228'")), root, 20210228)
    for _ in range(2):
        changed = event_counts.add_arrivals(spark, str(tmp_path), root, "20210228")
        assert sorted(map(tuple, changed.collect())) == [
            (date(2021, 2, 27), "offer", "x", 1, 1, 2), (date(2021, 3, 1), "offer", None, 0, 1, 1)]
        assert committed_version(spark, root) == 20210302
        counts = read_version(spark, root, 20210302, event_counts.STORED)
        assert sorted(r["n"] for r in counts.collect()) == [1, 1, 2]
    later = event_counts.add_arrivals(spark, str(tmp_path), root, "20210302")
    assert later.count() == 0


def test_only_the_wanted_days_files_are_opened(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/tracking_log.parquet").limit(50)
    root = f"{tmp_path}/20210101/tracking_log.parquet"
    for folder in ("2021/03/30", "20210331/part", "dt=20210401"):
        log.drop("dt").write.parquet(f"{root}/{folder}")
    log.where("dt < '20210329'").write.parquet(f"{root}/unsorted")
    os.makedirs(f"{root}/2021/03/29")
    with open(f"{root}/2021/03/29/broken.parquet", "w") as f:
        f.write("not a table, made up: opening it fails")
    got = log_after(spark, f"{tmp_path}/20210101", "tracking_log", "20210329").groupBy("dt").count().collect()
    assert {r.dt: r["count"] for r in got} == {"20210330": 50, "20210331": 50, "20210401": 50}
    with pytest.raises(Exception, match="broken.parquet"):
        log_after(spark, f"{tmp_path}/20210101", "tracking_log").count()
