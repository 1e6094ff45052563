"""Reports refresh the fact store first; they match reference SQL over the seed facts plus
the facts the refresh adds."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from rollwatch.operators.facts import export_form
from rollwatch.operators.trust import TRUSTCHAIN_REPORT_SQL
from rollwatch.operators.visibility import KEY_REPORT_SQL
from rollwatch.plans import jobs, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def refreshed(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    added = export_form(jobs.refresh_store(spark, data_dir)).toPandas()
    return data_dir, added


def test_refresh_adds_only_new_facts(spark, refreshed):
    data_dir, added = refreshed
    stored = jobs.stored_facts(spark, data_dir)
    assert len(added) > 0
    assert len(added) == len(added.drop_duplicates())
    new = spark.createDataFrame(added)
    assert new.join(export_form(stored), list(new.columns), "left_semi").count() == 0


@pytest.mark.parametrize("job, goal", [("publication_report", "pubdelay"), ("propagation_report", "propdelay")])
def test_key_reports_match_sql(spark, refreshed, job, goal):
    data_dir, added = refreshed
    cols, expected = duckdb_rows(data_dir, f"SELECT * EXCLUDE (goal) FROM ({KEY_REPORT_SQL}) WHERE goal = '{goal}'",
                                 extra_facts=added)
    result = getattr(jobs, job)(spark, data_dir)
    assert result.columns == cols
    problem = diff([tuple(r) for r in result.collect()], expected)
    assert problem is None, problem


def test_trustchain_report_matches_sql(spark, refreshed):
    data_dir, added = refreshed
    cols, expected = duckdb_rows(data_dir, TRUSTCHAIN_REPORT_SQL, extra_facts=added)
    result = jobs.trustchain_report(spark, data_dir)
    problem = diff([tuple(r) for r in result.collect()], expected)
    assert problem is None, problem


def test_shares_sum_to_100(spark, data_root):
    shares = jobs.trust_state_shares(spark, os.path.join(data_root, "sf0.01"))
    sums = shares.groupBy("bucket", "target").agg(F.sum("share").alias("s"), F.count("share").alias("n"))
    assert sums.where((F.col("n") > 0) & (F.abs(F.col("s") - 100) > 0.02)).count() == 0


def test_report_arguments_are_checked(spark, data_root):
    with pytest.raises(ValueError):
        reports.parse_date("2026-03-02")
    with pytest.raises(ValueError):
        reports.check_record("rrsig")
    assert reports.parse_date("2026-03-02 00:00") == 1772409600


def test_json_documents(spark, data_root):
    import json
    docs = jobs.trust_report_json(spark, os.path.join(data_root, "sf0.01")).collect()
    doc = json.loads(docs[0].report)
    assert set(doc) <= {"4", "6"} and all(set(v) == {"secure", "insecure", "bogus"} for v in doc.values())
    assert all(set(leaf) == {"probes", "share"} for v in doc.values() for leaf in v.values())


def test_export_is_ordered_and_files_follow_the_order(spark, data_root):
    import glob
    import json
    import pyarrow.parquet as pq
    result = jobs.export_observations(spark, os.path.join(data_root, "sf0.01"))
    keys = [(r.msm_id, r.ts) for r in result.select("msm_id", "ts").collect()]
    assert keys == sorted(keys)
    for row in result.select("vals").collect():
        payload = json.loads(row.vals)
        assert isinstance(payload, dict) and payload
        assert row.vals == "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in payload.items()) + "}"
    folder = result.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    rows = []
    for part in sorted(glob.glob(f"{folder}/part-*.parquet")):
        rows += [(r["msm_id"], r["ts"]) for r in pq.read_table(part, columns=["msm_id", "ts"]).to_pylist()]
    assert rows == sorted(rows) and len(rows) == len(keys)


def test_groundtruth_on_complete_buckets_adds_no_more(spark, data_root):
    from rollwatch.session import new_run_dir
    from rollwatch.sources import load_tables
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    every = {r.vp for r in reports.groundtruth_run(t, new_run_dir(spark, "gt-all")).collect()}
    complete = {r.vp for r in reports.groundtruth_run(t, new_run_dir(spark, "gt-complete"),
                                                       complete_buckets_only=True).collect()}
    listed = {r.vp for r in t.excluded_vps.collect()}
    assert listed <= complete <= every
