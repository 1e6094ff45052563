"""Sketch-based results stay within their stated error of the exact values."""

import os

from pyspark.sql import functions as F

from rollwatch.plans import jobs


def test_approx_visibility_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    keys = ["record", "bucket", "target", "key_class", "key_tag"]
    exact = jobs.publication_visibility(spark, data_dir)
    approx = jobs.approx_publication_visibility(spark, data_dir).withColumnRenamed("probes", "estimate")
    joined = exact.join(approx, keys, "full_outer")
    assert joined.where(F.col("probes").isNull() | F.col("estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("estimate") - F.col("probes")) > 0.05 * F.col("probes")).count() == 0


def nearest_rank(values, pct):
    ordered = sorted(values)
    pct = min(max(pct, 0.0), 100.0)
    rank = max(1, -(-len(ordered) * pct // 100))
    return ordered[int(rank) - 1]


def test_lag_quantiles_within_one_percent_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    first = jobs.vp_key_first_seen(spark, data_dir)
    published = {(r.record, r.key_class, r.key_tag): r.published
                 for r in jobs.propagation_delay(spark, data_dir).collect() if r.published is not None}
    lags = {}
    for r in first.collect():
        key = (r.record, r.key_class, r.key_tag)
        if key in published:
            lags.setdefault((r.record, r.target, r.key_class, r.key_tag), []).append(r.first_ts - published[key])
    got = {(r.record, r.target, r.key_class, r.key_tag): r for r in jobs.propagation_lag_quantiles(spark, data_dir).collect()}
    assert set(got) == set(lags)
    for key, values in lags.items():
        row = got[key]
        assert row.vps == len(values)
        for pct, value in ((50, row.p50), (90, row.p90), (99, row.p99)):
            assert nearest_rank(values, pct - 1) <= value <= nearest_rank(values, pct + 1), (key, pct)
