"""Session helpers: recommended settings never override the cluster's, and shared folders resolve."""

from __future__ import annotations

import os

from ledgerline.session import RECOMMENDED, configure
from ledgerline.sources.sinks import checkpoint_root, cut_lineage, discard_intermediates, output_root


def test_configure_keeps_existing_settings(spark):
    key = "spark.sql.adaptive.skewJoin.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        configure(spark)
        assert spark.conf.get(key) == "false"
        for k in RECOMMENDED:
            assert spark.conf.get(k, None) is not None
    finally:
        spark.conf.set(key, before)


def test_checkpoint_folder_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert output_root(spark)


def test_cut_lineage_reads_back_the_same_rows(spark):
    df = spark.range(0, 1000).selectExpr("id", "id % 7 AS g")
    cut = cut_lineage(df, "test")
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in df.collect())
    assert "FileScan" in cut._jdf.queryExecution().executedPlan().toString()


def test_intermediates_are_deleted_on_request(spark):
    kept = cut_lineage(spark.range(5), "short-lived")
    folder = kept.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file://")
    assert os.path.isdir(folder)
    discard_intermediates(spark)
    assert not os.path.exists(folder)
