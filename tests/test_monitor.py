"""A store that outlasts its runs, downloaded files, and the rollover checks; all rows are made up
for the tests and expected values follow from a plain reading of them."""

import datetime as dt
import json

import wire
from test_ingest import KEYS, SERVFAIL, ZONE, raw_rows, registry
from rollwatch import schemas
from rollwatch.operators import rollover
from rollwatch.plans import monitor, store
from rollwatch.session import new_run_dir
from rollwatch.sources.tables import read_downloads

SIGHTINGS = "goal string, record string, target string, ts long, vp string, key_class string, key_tag int"


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def test_runs_load_only_new_results_and_keep_exclusions(spark):
    noerror = wire.b64(wire.message(question=ZONE))
    raw = [(1, 10, ts, 4, 1, "10.0.0.1", "192.0.2.53", None, (KEYS, 1.0, 1), None, at(fetched))
           for ts, fetched in [(1000, 1001), (4000, 4001), (3900, 9000), (7000, 7001), (3000, 8000)]]
    # Resolver 5_r validates nothing: its valid domain fails in two buckets. 6_r is insecure.
    for bucket in (0, 7200):
        for msm, code5 in ((3, SERVFAIL), (4, SERVFAIL)):
            for probe, code in ((5, code5), (6, noerror)):
                raw.append((msm, probe, bucket + 10, 4, 1, "s", None, None, None,
                            [(0, 4, "r", None, (code, 1.0, 1))], at(bucket + 11)))
    raw = spark.createDataFrame(raw, schemas.PROBE_RESULTS)
    reg = spark.createDataFrame([(1, "pubdelay", "dnskey", "192.0.2.53", 0, True), (3, "trustchain", "valid", "4", 0, True),
                                 (4, "trustchain", "bogus", "4", 0, True)], schemas.MEASUREMENTS)
    run = new_run_dir(spark, "monitor-test")
    open_ = lambda: monitor.open_store(spark, f"{run}/store", spark.createDataFrame([], schemas.MEASUREMENT_DATA),
                                       spark.createDataFrame([("x",)], schemas.EXCLUDED_VPS))
    log = [tuple(r) for r in monitor.monitoring_runs(raw, reg, open_(), [5000, 9000], f"{run}/a").collect()]
    # First run: results of 1000 and 4000 (two keys each) and one bucket of trust answers: too few to judge.
    assert log[0] == (5000, 6, 8, 8, 8, 3, 0)
    # Second run: 3900 and 4000 lie in the five minutes read again, 3000 before them; 7000 is new. All
    # eight trust answers are read, four of them again.
    assert log[1] == (9000, 11, 8, 16, 16, 3, 0)
    again = monitor.monitor_once(raw, reg, open_(), 9000, f"{run}/b", judge=True)
    assert (again.new_facts, again.stored_facts, again.new_exclusions) == (0, 16, 1)
    after = monitor.monitor_once(raw, reg, open_(), 9000, f"{run}/c", judge=True)
    assert (after.new_facts, after.observations, after.vps, after.new_exclusions) == (0, 12, 2, 0)
    assert sorted(r.vp for r in open_().exclusions().collect()) == ["5_r", "x"]


def test_broken_downloads_and_messages_are_set_aside(spark, tmp_path):
    rows = spark.createDataFrame(raw_rows(), schemas.PROBE_RESULTS)
    lines = [r[0] for r in rows.selectExpr("to_json(struct(*))").collect()]
    unknown = json.dumps(json.loads(lines[0]) | {"lts": 5})
    (tmp_path / "1.json").write_text("\n".join([*reversed(lines), lines[0][:len(lines[0]) // 2], unknown]))
    run = new_run_dir(spark, "downloads-test")
    direct = store.ingest(rows, registry(spark), store.FactStore(spark, f"{run}/direct"), f"{run}/d", ZONE)
    kept = store.FactStore(spark, f"{run}/store")
    read = lambda: read_downloads(spark, str(tmp_path))
    first = store.ingest_downloads(read(), registry(spark), kept, f"{run}/a", ZONE)
    assert {tuple(r) for r in first.collect()} == {tuple(r) for r in direct.collect()}
    assert store.ingest_downloads(read(), registry(spark), kept, f"{run}/b", ZONE).count() == 0
    broken = spark.read.schema(store.BROKEN).parquet(kept.broken_path).collect()
    assert [r.document for r in broken] == [lines[0][:len(lines[0]) // 2]] and broken[0].file.endswith("1.json")
    raw = {r.vp: r.raw for r in kept.quarantined().collect()}
    assert raw["12_192.0.2.53"].src_addr == "10.0.0.3" and len(raw["10_10.0.0.7"].resultset) == 4


def test_rollover_phases(spark):
    pub = lambda target, ts, tag: ("pubdelay", "dnskey", target, ts, "p", "257", tag)
    prop = lambda vp, ts, tag: ("propdelay", "dnskey", "4", ts, vp, "257", tag)
    rows = [pub("a", 10, 1), pub("a", 20, 1), pub("b", 12, 1), pub("a", 20, 2), pub("a", 30, 2), pub("b", 31, 2),
            prop("u", 11, 1), prop("v", 9, 1), prop("v", 15, 1), prop("u", 25, 2), prop("v", 26, 1), prop("v", 5, 2)]
    got = {(r.key_tag, r.step): (r.ts, r.seconds, r.pending)
           for r in rollover.key_rollover_phases(spark.createDataFrame(rows + rows, SIGHTINGS)).collect()}
    assert got == {(1, "published"): (10, 0, None), (1, "withdrawn"): (20, 10, None), (1, "propagated"): (15, 5, 0),
                   (2, "published"): (20, 0, None), (2, "withdrawn"): (None, None, None),
                   (2, "propagated"): (None, None, 1)}


def test_swap_safety(spark):
    see = lambda record, target, ts, tag: ("pubdelay", record, target, ts, "p", "DS" if record == "ds" else "257", tag)
    rows = [see("dnskey", "a", 0, 1), see("dnskey", "b", 0, 1), see("ds", "p", 0, 1), see("ds", "p", 5000, 1),
            see("dnskey", "a", 1000, 2), see("dnskey", "b", 2000, 2), see("ds", "p", 5000, 2), see("ds", "p", 9000, 2),
            see("dnskey", "a", 6000, 1), see("dnskey", "a", 9999, 2), see("dnskey", "b", 9999, 1), see("ds", "p", 9000, 3)]
    got = {r.key_tag: tuple(r)[1:] for r in rollover.ds_swap_safety(spark.createDataFrame(rows, SIGHTINGS)).collect()}
    assert got == {1: (None, None, False, 5000, 6000, True), 2: (2000, 5000, True, None, 2000, True),
                   3: (None, 9000, True, None, None, False)}


def test_bogus_diagnosis(spark):
    see = lambda vp, record, ts, cls, tag: ("propdelay", record, "4", ts, vp, cls, tag)
    rows = [see("u", "ds", 100, "DS", 1), see("u", "dnskey", 100, "257", 2), see("u", "dnskey", 100, "257", 1),
            see("u", "dnskey", 7200, "257", 3), see("u", "dnskey", 9000, "256", 1), see("v", "ds", 7199, "DS", 1)]
    states = spark.createDataFrame([(b, "4", vp, s) for b, vp, s in [
        (0, "u", "bogus"), (7200, "u", "bogus"), (0, "v", "bogus"), (7200, "v", "secure"), (0, None, "bogus")]],
        "bucket long, target string, vp string, state string")
    got = {(r.bucket, r.vp): tuple(r)[3:] for r in
           rollover.bogus_diagnosis(states, spark.createDataFrame(rows, SIGHTINGS)).collect()}
    assert got == {(0, "u"): (100, [1], 100, [1, 2], "other"), (7200, "u"): (100, [1], 9000, [], "broken_chain"),
                   (0, "v"): (7199, [1], None, None, "unknown")}
