"""Physical plans: filters reach the Parquet scan, the registry is broadcast, the DNS reader
runs once per message, and no other job runs Python."""

import os

import pytest

from rollwatch.operators.facts import new_facts
from rollwatch.plans import jobs


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_filters_reach_the_scan(spark, data_dir, capsys):
    plan = plan_of(jobs.observations_in_range(spark, data_dir), capsys)
    assert "EqualTo(monitoring_goal,propdelay)" in plan
    assert "GreaterThanOrEqual(ts,1772668800)" in plan and "LessThanOrEqual(ts,1772755199)" in plan
    assert "BroadcastHashJoin LeftSemi" in plan


@pytest.mark.parametrize("name", ["decoded_facts", "decode_responses", "trust_return_codes", "vp_reliability"])
def test_reader_runs_once(spark, data_dir, capsys, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir), capsys)
    assert plan.count("ArrowEvalPython (") == 1


@pytest.mark.parametrize("name", ["key_share", "trust_state_shares", "stored_facts", "densified_key_series",
                                  "exclusion_impact", "measurement_health"])
def test_no_python_outside_the_reader(spark, data_dir, capsys, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir), capsys)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_nested_fields(spark, data_dir, capsys):
    plan = plan_of(jobs.decoded_facts(spark, data_dir), capsys)
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<msm_id:bigint,prb_id")][0]
    assert "resultset:array<struct<af:int,dst_addr:string,result:struct<abuf:string>>>" in scan
    assert "fetched_at" not in scan and "src_addr" not in scan


@pytest.mark.parametrize("name, scans", [("key_share", 2), ("key_class_census", 1), ("key_inventory", 1), ("trust_state_shares", 1)])
def test_both_goals_are_read_in_one_scan(spark, data_dir, capsys, name, scans):
    plan = plan_of(getattr(jobs, name)(spark, data_dir), capsys)
    reads = [line for line in plan.splitlines() if line.startswith("Location:") and "measurement_data" in line]
    assert len(reads) == scans


def test_new_facts_are_found_without_sorting(spark, data_dir, capsys):
    """Also when neither side is small enough to broadcast."""
    facts = jobs.stored_facts(spark, data_dir)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(new_facts(facts, facts.where("ts % 2 = 0")), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "HashAggregate" in plan and "Join" not in plan and "Sort" not in plan
