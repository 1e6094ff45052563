"""Decoding raw results into facts, against a plain-Python reading of the same rows, and the
fact store's idempotent appends."""

import datetime as dt


import wire
from rollwatch import schemas
from rollwatch.operators import facts as facts_ops
from rollwatch.operators import responses
from rollwatch.plans import store
from rollwatch.session import new_run_dir

ZONE = "rollme.test."
KSK = wire.dnskey(257, 3, 13, b"\x11" * 64)
ZSK = wire.dnskey(256, 3, 13, b"\x22" * 64)


def _msg(rcode=0, answers=(), question=ZONE, qtype=48):
    return wire.b64(wire.message(rcode=rcode, question=question, qtype=qtype, answers=answers))


KEYS = _msg(answers=[wire.record(wire.pointer(12), 48, KSK), wire.record(wire.pointer(12), 48, ZSK),
                     wire.record(wire.pointer(12), 46, b"\x00" * 30),
                     wire.record(wire.name("other.test."), 48, ZSK),
                     wire.record(wire.name("RollMe.Test."), 48, KSK)])
TWO_DIGESTS = _msg(qtype=43, answers=[wire.record(wire.pointer(12), 43, wire.ds(4242, digest_type=2)),
                                      wire.record(wire.pointer(12), 43, wire.ds(4242, digest_type=4, digest=b"\x02" * 48))])
SERVFAIL = _msg(rcode=2)
REFUSED = _msg(rcode=5)

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _entry(af, dst, abuf, error=None):
    return (1000, af, dst, error, None if abuf is None else (abuf, 10.0, 100))


def raw_rows():
    """Raw results made up for the test: direct and resolver queries, repeats, errors,
    unreadable messages, an empty resultset and an unregistered measurement."""
    rows = [
        (1, 10, 1000, 4, 1, "10.0.0.1", "192.0.2.53", None, (KEYS, 1.0, 1), None, T0),
        (1, 10, 1000, 4, 1, "10.0.0.1", "192.0.2.53", None, (KEYS, 1.0, 1), None, T0),
        (1, 10, 1000, 4, 1, "10.0.0.1", "192.0.2.53", None, (KEYS, 1.0, 1), None, T0 + dt.timedelta(hours=3)),
        (1, 11, 1300, 4, 1, "10.0.0.2", "192.0.2.53", '{"timeout": 5000}', None, None, T0),
        (1, 12, 1300, 4, 1, "10.0.0.3", "192.0.2.53", None, ("AAEB", 1.0, 3), None, T0),
        (2, 10, 1000, 4, 1, "10.0.0.1", "192.0.2.200", None, (TWO_DIGESTS, 1.0, 1), None, T0),
        (3, 10, 2000, 4, 1, "10.0.0.1", None, None, None,
         [_entry(4, "192.168.1.1", SERVFAIL), _entry(4, "10.0.0.9", REFUSED), _entry(4, "10.0.0.8", None, "x"),
          _entry(4, "10.0.0.7", "not base64!")], T0),
        (4, 10, 2000, 6, 1, "10.0.0.1", None, None, None, [], T0),
        (9, 10, 2000, 4, 1, "10.0.0.1", "192.0.2.53", None, (KEYS, 1.0, 1), None, T0),
    ]
    return rows


def registry(spark):
    return spark.createDataFrame(
        [(1, "pubdelay", "dnskey", "192.0.2.53", 0, True), (2, "pubdelay", "ds", "192.0.2.200", 0, True),
         (3, "trustchain", "valid", "4", 0, True), (4, "trustchain", "bogus", "6", 0, True)], schemas.MEASUREMENTS)


def test_quarantine_lists_unreadable_messages(spark):
    raw = spark.createDataFrame(raw_rows(), schemas.PROBE_RESULTS)
    got = sorted((r.vp, r.reason) for r in responses.quarantined_messages(raw).collect())
    assert got == [("10_10.0.0.7", "not_base64"), ("12_192.0.2.53", "unreadable")]


def test_observations_keep_exact_owner_and_collapse_digests(spark):
    raw = spark.createDataFrame(raw_rows(), schemas.PROBE_RESULTS)
    dnskeys = responses.dnskey_observations(raw, ZONE).collect()
    assert sorted((r.msm_id, r.flags) for r in dnskeys) == [(1, 256), (1, 257), (9, 256), (9, 257)]
    assert [(r.msm_id, r.key_tag) for r in responses.ds_observations(raw, ZONE).collect()] == [(2, 4242)]


def test_options_fold_case_and_drop_errors(spark):
    raw = spark.createDataFrame(raw_rows(), schemas.PROBE_RESULTS)
    folded = responses.dnskey_observations(raw, ZONE, fold_case=True).collect()
    # The owner written RollMe.Test. adds nothing new: its key equals the zone's KSK.
    assert len(folded) == len(responses.dnskey_observations(raw, ZONE).collect())
    assert responses.explode_responses(raw).count() - responses.explode_responses(raw, drop_errors=True).count() == 0
    errored = spark.createDataFrame(
        [(5, 1, 1, 4, 1, "10.0.0.1", "192.0.2.9", '{"timeout": 5000}', (SERVFAIL, 1.0, 1), None, T0)],
        schemas.PROBE_RESULTS)
    assert responses.explode_responses(errored).count() == 1
    assert responses.explode_responses(errored, drop_errors=True).count() == 0


def test_read_results_from_json_archive(spark, tmp_path):
    import json
    # A downloaded archive made up for the test: one direct result, failure object as JSON.
    line = {"msm_id": 1, "prb_id": 10, "timestamp": 1000, "af": 4, "fw": 5080, "src_addr": "10.0.0.1",
            "dst_addr": "192.0.2.53", "error": {"timeout": 5000}, "result": {"abuf": SERVFAIL, "rt": 1.5, "size": 29}}
    path = tmp_path / "results.json"
    path.write_text(json.dumps(line) + "\n")
    from rollwatch.sources import read_results
    row = read_results(spark, str(path)).first()
    assert (row.msm_id, row.result.abuf, json.loads(row.error)) == (1, SERVFAIL, {"timeout": 5000})
    assert row.fetched_at is not None


def test_start_day_origin(spark):
    from rollwatch.functions.columns import bucket_start, start_day_origin
    df = spark.createDataFrame([(1704067300,)], "ts bigint")
    assert df.select(bucket_start("ts", 7000)).first()[0] == 1704066000
    origin = start_day_origin(df)
    assert origin == 1704067200
    assert df.select(bucket_start("ts", 7000, origin)).first()[0] == 1704067200


def test_import_seed_then_append(spark, data_root):
    import os
    from rollwatch.sources.tables import read_table
    data_dir = os.path.join(data_root, "sf0.001")
    seed = read_table(spark, data_dir, "measurement_data")
    run = new_run_dir(spark, "import-test")
    fact_store = store.FactStore(spark, f"{run}/store", seed=seed)
    before = {tuple(r) for r in fact_store.read().collect()}
    imported = fact_store.import_seed()
    assert imported.count() == len(before)
    assert {tuple(r) for r in fact_store.read().collect()} == before
    assert fact_store.append(facts_ops.stored_facts(seed)).count() == 0
