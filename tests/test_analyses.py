"""Hand-computed cases for the trust states, the two share definitions and rounding."""

import itertools

import pytest

from rollwatch.functions.columns import percent
from rollwatch.operators import trust, visibility
from rollwatch.operators.facts import merge_exclusions, refresh_ranges


def _fact_rows(spark, rows):
    """rows: (ts, target, vp, query_type, return_code) trust facts of registered measurements."""
    return spark.createDataFrame(
        [(1, "trustchain", qt, target, ts, vp, None, None, None, None, rc) for ts, target, vp, qt, rc in rows],
        "msm_id bigint, monitoring_goal string, query_type string, target string, ts bigint, vp string, "
        "algorithm int, protocol int, flags int, key_tag int, return_code string")


def expected_state(vn, vs, bn, bs):
    if vn and not vs and not bn and bs:
        return "secure"
    if vn and not vs and bn and not bs:
        return "insecure"
    if not vn and vs and not bn and bs:
        return "bogus"
    return "inconsistent"


def test_all_sixteen_patterns(spark):
    rows = []
    for i, (vn, vs, bn, bs) in enumerate(itertools.product([0, 1], repeat=4)):
        vp = f"{i}_192.0.2.1"
        rows += [(7200, "4", vp, "valid", "NOERROR")] * vn + [(7200, "4", vp, "valid", "SERVFAIL")] * vs
        rows += [(7200, "4", vp, "bogus", "NOERROR")] * bn + [(7200, "4", vp, "bogus", "SERVFAIL")] * bs
        rows += [(7201, "4", vp, "valid", "REFUSED")]
    states = {r.vp: r.state for r in trust.vp_trust_states(trust.return_code_matrix(_fact_rows(spark, rows))).collect()}
    for i, pattern in enumerate(itertools.product([0, 1], repeat=4)):
        assert states[f"{i}_192.0.2.1"] == expected_state(*pattern), pattern


def test_trust_example_states_shares_and_exclusions(spark):
    # Seven made-up VPs, one per answer pattern, in one bucket on IPv4.
    b = 7200
    rows = [(b, "4", "a", "valid", "NOERROR"), (b, "4", "a", "bogus", "SERVFAIL"),
            (b, "4", "b", "valid", "NOERROR"), (b, "4", "b", "valid", "REFUSED"), (b, "4", "b", "bogus", "SERVFAIL"),
            (b, "4", "c", "valid", "NOERROR"), (b, "4", "c", "bogus", "NOERROR"),
            (b, "4", "d", "valid", "SERVFAIL"), (b, "4", "d", "bogus", "SERVFAIL"),
            (b, "4", "e", "valid", "NOERROR"), (b, "4", "e", "valid", "SERVFAIL"), (b, "4", "e", "bogus", "SERVFAIL"),
            (b, "4", "f", "valid", "NOERROR"),
            (b, "4", "g", "valid", "REFUSED"), (b, "4", "g", "bogus", "REFUSED")]
    matrix = trust.return_code_matrix(_fact_rows(spark, rows))
    states = trust.vp_trust_states(matrix)
    assert {r.vp: r.state for r in states.collect()} == {
        "a": "secure", "b": "secure", "c": "insecure", "d": "bogus", "e": "inconsistent", "f": "inconsistent",
        "g": "inconsistent"}
    shares = {(r.target, r.state): (r.probes, r.share)
              for r in trust.trust_state_shares(trust.trust_state_counts(states)).collect()}
    assert shares[("4", "secure")] == (2, 50.0)
    assert shares[("4", "insecure")] == (1, 25.0)
    assert shares[("4", "bogus")] == (1, 25.0)
    assert all(shares[("6", s)] == (0, None) for s in ("secure", "insecure", "bogus"))
    assert sorted(r.vp for r in trust.ground_truth_vps(states).collect()) == ["d", "e", "f", "g"]
    cov = trust.trust_coverage(matrix).first()
    assert (cov.buckets, cov.vps, cov.enough) == (1, 7, False)


def test_empty_coverage(spark):
    empty = _fact_rows(spark, []).limit(0)
    cov = trust.trust_coverage(trust.return_code_matrix(empty)).first()
    assert (cov.buckets, cov.vps, cov.enough) == (0, 0, False)


def test_two_share_definitions(spark):
    # VPs a and b see tag 1; b, c and d see tag 2; a reports twice.
    rows = [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 2)]
    df = spark.createDataFrame([("pubdelay", "dnskey", 0, "192.0.2.53", "257", tag, vp, 0) for vp, tag in rows],
                               "goal string, record string, bucket bigint, target string, key_class string, "
                               "key_tag int, vp string, ts bigint")
    vis = visibility.visibility(df)
    shares = {r.key_tag: (r.probes, r.responding, r.share)
              for r in visibility.key_share(vis, visibility.responding_vps(df)).collect()}
    assert shares == {1: (2, 4, 50.0), 2: (3, 4, 75.0)}
    rel = {r.key_tag: r.relative for r in visibility.relative_visibility(vis).collect()}
    assert rel[2] == 100.0 and abs(rel[1] - 200.0 / 3.0) < 1e-9


@pytest.mark.parametrize("part, whole, share", [(1, 32, 3.12), (1, 800, 0.12), (1, 3, 33.33), (2, 3, 66.67),
                                                (0, 5, 0.0), (1, 0, None), (3, 3, 100.0)])
def test_percent_rounds_half_to_even(spark, part, whole, share):
    got = spark.createDataFrame([(part, whole)], "p bigint, w bigint").select(percent("p", "w")).first()[0]
    assert got == share


def test_refresh_ranges_examples(spark):
    marks = spark.createDataFrame([(1, 100, 1000), (2, 100, None)], "msm_id bigint, registered_ts bigint, latest_ts bigint")
    assert {r.msm_id: (r.load_from, r.load_to) for r in refresh_ranges(marks, 2000).collect()} == {
        1: (700, 2000), 2: (100, 2000)}
    assert {r.msm_id: (r.load_from, r.load_to) for r in refresh_ranges(marks, 1000).collect()} == {
        1: (None, None), 2: (100, 1000)}


def test_merge_exclusions_keeps_entries_and_adds_once(spark):
    # Exclusion entries made up for the test, as a person might edit them: a NULL, a padded
    # entry and a repeated one.
    excluded = spark.createDataFrame([(None,), (" 1_192.0.2.1",), ("2_192.0.2.2",), ("2_192.0.2.2",)], "vp string")
    new = spark.createDataFrame([("1_192.0.2.1",), ("2_192.0.2.2",), ("3_192.0.2.3",), ("3_192.0.2.3",)], "vp string")
    once = merge_exclusions(excluded, new)
    assert sorted(once.collect(), key=lambda r: str(r.vp)) == sorted(
        [(None,), (" 1_192.0.2.1",), ("2_192.0.2.2",), ("2_192.0.2.2",), ("1_192.0.2.1",), ("3_192.0.2.3",)],
        key=lambda r: str(r[0]))
    twice = merge_exclusions(once, new)
    assert twice.count() == once.count()


def test_bogus_incidents_runs(spark):
    shares = spark.createDataFrame(
        [(b * 7200, "4", "bogus", 1, s) for b, s in [(1, 30.0), (2, 40.0), (3, 10.0), (4, 26.0), (6, 50.0), (7, None)]],
        "bucket bigint, target string, state string, probes bigint, share double")
    got = sorted(tuple(r) for r in trust.bogus_incidents(shares).collect())
    assert got == [("4", 7200, 14400, 2, 40.0), ("4", 28800, 28800, 1, 26.0), ("4", 43200, 43200, 1, 50.0)]


def test_ground_truth_on_complete_buckets_only(spark):
    # Made-up VP x: bogus in a full bucket; VP y: only the validating domain answered in an
    # edge bucket, which counts as inconsistent unless edge buckets are left out.
    rows = [(7200, "4", "x", "valid", "SERVFAIL"), (7200, "4", "x", "bogus", "SERVFAIL"),
            (14400, "4", "y", "valid", "NOERROR")]
    obs = _fact_rows(spark, rows)
    states = trust.vp_trust_states(trust.return_code_matrix(obs))
    assert sorted(r.vp for r in trust.ground_truth_vps(states).collect()) == ["x", "y"]
    complete = trust.complete_buckets(obs)
    assert [r.vp for r in trust.ground_truth_vps(states, complete).collect()] == ["x"]
