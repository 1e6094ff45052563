"""The visibility summary, the monitoring session and corrected trust figures against SQL over all facts
and against reports computed run by run."""

import os

import duckdb
import pytest

from compare import diff, duckdb_rows
from rollwatch import schemas
from rollwatch.operators import bitmaps, corrections, responses, trust
from rollwatch.operators.facts import drop_excluded, export_form
from rollwatch.operators.trust import GROUND_TRUTH_VPS_SQL, TRUSTCHAIN_REPORT_SQL
from rollwatch.operators.visibility import KEY_REPORT_SQL
from rollwatch.plans import jobs
from rollwatch.plans.summary import VisibilitySummary
from rollwatch.session import new_run_dir
from rollwatch.sources.tables import load_tables

START = 1772582400


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def refreshed(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, export_form(jobs.refresh_store(spark, folder)).toPandas()


def test_summary_equals_a_direct_count(spark, refreshed):
    folder, added = refreshed
    path = new_run_dir(spark, "summary-test")
    columns, expected = duckdb_rows(folder, bitmaps.BITMAP_VISIBILITY_SQL, extra_facts=added)
    for _ in range(2):  # the second run finds nothing new
        result = jobs.vp_bitmaps(spark, folder, summary_path=path)
        assert result.columns == columns and expected
        assert diff(map(tuple, result.collect()), expected) is None


def test_summary_of_many_vantage_points(spark):
    """More vantage points than one bitmap holds, added in two steps, some of them twice."""
    facts = lambda first, last, tag: spark.range(first, last).selectExpr(
        "1L msm_id", "'propdelay' monitoring_goal", "'dnskey' query_type", "'4' target", "id % 900 ts", "string(id) vp", "8 algorithm",
        "3 protocol", "257 flags", f"{tag} key_tag", "string(null) return_code")
    summary = VisibilitySummary(spark, new_run_dir(spark, "summary-test"))
    summary.extend(facts(0, 40_000, 1))
    summary.extend(facts(30_000, 70_000, 2))
    summary.extend(facts(30_000, 70_000, 2).limit(0))
    numbers = summary.numbers().agg({"number": "max", "vp": "count"}).first()
    assert sorted(numbers) == [70_000, 70_000] and summary.numbers().select("number").distinct().count() == 70_000
    registry = spark.createDataFrame([(1, "propdelay", "dnskey", "4", 0, True)], schemas.MEASUREMENTS)
    for gone, counts in ((range(0), (40_000, 40_000, 70_000)), (range(29_000, 31_000), (38_000, 39_000, 68_000))):
        excluded = spark.createDataFrame([(str(i),) for i in gone] + [(None,), ("x",)], schemas.EXCLUDED_VPS)
        rows = summary.visibility(registry, excluded, [900, 1800], new_run_dir(spark, "summary-test")).collect()
        assert {(r.width, r.key_tag, r.probes, r.responding) for r in rows} == {
            (w, tag, counts[tag - 1], counts[2]) for w in (900, 1800) for tag in (1, 2)}
    with pytest.raises(ValueError):
        summary.visibility(registry, excluded, [400], new_run_dir(spark, "summary-test"))


def test_session_reports_leave_out_resolvers_that_failed_before(spark, refreshed, tmp_path):
    folder, added = refreshed
    con = duckdb.connect()
    con.register("added", added)
    con.execute(f"CREATE TABLE facts AS FROM read_parquet('{folder}/measurement_data.parquet') UNION ALL FROM added")
    for part, chosen in (("before", f"ts < {START}"), ("after", f"ts >= {START}")):
        (tmp_path / part).mkdir()
        con.execute(f"COPY (FROM facts WHERE {chosen}) TO '{tmp_path}/{part}/measurement_data.parquet'")
        for name in ("probe_results", "measurements", "nameservers", "excluded_vps"):
            os.symlink(f"{folder}/{name}.parquet", tmp_path / part / f"{name}.parquet")
    failing = duckdb_rows(str(tmp_path / "before"), GROUND_TRUTH_VPS_SQL)[1]
    assert failing
    con.execute("CREATE TABLE failing (vp VARCHAR)")
    con.executemany("INSERT INTO failing VALUES (?)", failing)
    os.unlink(tmp_path / "after" / "excluded_vps.parquet")
    con.execute(f"COPY (FROM read_parquet('{folder}/excluded_vps.parquet') UNION ALL FROM failing) "
                f"TO '{tmp_path}/after/excluded_vps.parquet'")
    expected = duckdb_rows(str(tmp_path / "after"), f"""
        SELECT goal, record, bucket, target, key_class || ':' || key_tag, probes, share FROM ({KEY_REPORT_SQL})
        UNION ALL SELECT 'trustchain', NULL, bucket, target, state, probes, share FROM ({TRUSTCHAIN_REPORT_SQL})""")[1]
    store = new_run_dir(spark, "session-test")
    for _ in range(2):
        assert diff(map(tuple, jobs.rollover_session(spark, folder, START, store).collect()), expected) is None


def test_corrections_equal_reports_of_every_run(spark, data_root):
    folder = os.path.join(data_root, "odd")
    t = load_tables(spark, folder)
    runs, before, expected = corrections.RUNS[::3], None, []
    for run in runs:
        facts = responses.decoded_facts(t.probe_results.where(f"fetched_at <= timestamp_seconds({run})"),
                                        t.measurements.where("monitoring_goal = 'trustchain'"))
        states = trust.vp_trust_states(trust.return_code_matrix(drop_excluded(facts, t.excluded_vps)))
        report = {tuple(r)[:3]: tuple(r)[3:] for r in trust.trust_state_shares(trust.trust_state_counts(states))
                  .where(f"bucket + 7200 <= {run}").collect()}
        if before is not None:
            for key in report:
                old = before[1].get(key, (0, None))
                if key[0] + 7200 <= before[0] and old != report[key]:
                    expected.append((run, *key, *old, *report[key]))
        before = run, report
    assert expected
    assert diff(map(tuple, jobs.trust_corrections(spark, folder, runs).collect()), expected) is None
