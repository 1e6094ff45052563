"""Rules of the fact store and its refresh, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from rollwatch.functions.columns import is_json_object
from rollwatch.operators.facts import load_ranges
from rollwatch.plans import jobs


def test_only_whole_json_objects_are_payloads(spark):
    texts = {'{"key_tag": 1}': True, '{"key_tag": 1} ': True, '{"key_tag": 1}\t\r\n': True,
             '{"key_tag": 1} x': False, '{"a": 1}{"b": 2}': False,
             '{"a": {"b": [1]}}': True, "{}": True, "[1]": False, "1": False, "x": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "vals string")
    got = {r[0]: bool(r[1]) for r in rows.select("vals", is_json_object("vals")).collect()}
    assert got == texts | {None: False}


def test_refresh_reads_only_the_ranges_and_pushes_their_bounds_down(spark, tmp_path):
    rows = [(m, t) for m in (1, 2, 3) for t in (99, 100, 150, 200, 201, 900)]
    path = f"{tmp_path}/raw"
    spark.createDataFrame(rows, "msm_id long, timestamp long").write.parquet(path)
    ranges = spark.createDataFrame([(1, 100, 200), (2, 150, 201), (3, None, None)],
                                   "msm_id long, load_from long, load_to long")
    loaded = load_ranges(spark.read.parquet(path), ranges)
    assert sorted(map(tuple, loaded.collect())) == [(1, 100), (1, 150), (1, 200), (2, 150), (2, 200), (2, 201)]
    plan = loaded._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(timestamp,100)" in plan and "LessThanOrEqual(timestamp,201)" in plan
    nothing = ranges.where(F.col("load_from").isNull())
    assert load_ranges(spark.read.parquet(path), nothing).count() == 0


def test_report_of_one_record(spark, data_root):
    path = f"{data_root}/sf0.001"
    every = {tuple(r) for r in jobs.propagation_report(spark, path).collect()}
    one = {tuple(r) for r in jobs.propagation_report(spark, path, record="ds").collect()}
    assert one and one == {r for r in every if r[0] == "ds"}
    with pytest.raises(ValueError):
        jobs.propagation_report(spark, path, record="mx")


def test_wide_series_and_json_report_hold_the_long_reports(spark, data_root):
    import json
    path = f"{data_root}/sf0.001"
    dense = {(r.monitoring_goal if "monitoring_goal" in r else r.goal, r.bucket): 0
             for r in jobs.densified_key_series(spark, path).select("goal", "bucket").collect()}
    wide = jobs.key_series_wide(spark, path).collect()
    assert {(r.goal, r.bucket) for r in wide} == set(dense)
    report = {(r.record, r.bucket, r.target, r.key_class, str(r.key_tag)): r.probes
              for r in jobs.propagation_report(spark, path).collect()}
    nested = {}
    for r in jobs.key_report_json(spark, path).where("goal = 'propdelay'").collect():
        for target, classes in json.loads(r.report).items():
            for key_class, tags in classes.items():
                nested |= {(r.record, r.bucket, target, key_class, tag): leaf["probes"] for tag, leaf in tags.items()}
    assert nested == report
