"""Signatures, DS digests, outages, survival, change points and incident causes against plain readings
of the same rows in Python."""

import datetime as dt
import hashlib
import itertools
import os
import struct
from collections import defaultdict

import pytest

from compare import diff
from rollwatch.operators import outages, overlap, rollover, visibility
from rollwatch.plans import jobs, reports
from rollwatch.session import new_run_dir
from rollwatch.sources.tables import load_tables
from wire import b64, dnskey, ds, message, name, record

ZONE = "rollme.test."


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def responses(spark, folder):
    """Every response with a message: (msm_id, probe, ts, vantage point, message text)."""
    for r in load_tables(spark, folder).probe_results.collect():
        own = [(r.dst_addr, r.result)] if r.result else []
        for address, result in own + [(e.dst_addr, e.result) for e in r.resultset or []]:
            if result and result.abuf is not None:
                yield r.msm_id, r.prb_id, r.timestamp, address and f"{r.prb_id}_{address}", result.abuf


def plain_silences(times, end, gap):
    times = sorted(times)
    found = [(a, b) for a, b in zip(times, times[1:]) if b - a > gap]
    return found + ([(times[-1], None)] if end - times[-1] > gap else [])


def test_outages(spark, folder):
    end = max(r.timestamp for r in load_tables(spark, folder).probe_results.collect())
    vps, probes = defaultdict(set), defaultdict(set)
    for _, probe, ts, vp, _ in responses(spark, folder):
        probes[probe].add(ts)
        if vp:
            vps[probe, vp].add(ts)
    quiet = {p: plain_silences(t, end, outages.GAP) for p, t in probes.items()}
    expected = [(vp, a, b, (b or end) - a, any(x >= a and (y or end) <= (b or end) for x, y in quiet[probe]))
                for (probe, vp), times in vps.items() for a, b in plain_silences(times, end, outages.GAP)]
    assert diff(map(tuple, jobs.vp_outages(spark, folder).collect()), expected) is None


def test_responses_exactly_one_gap_apart_are_no_outage(spark):
    rows = spark.createDataFrame([("a", t) for t in (0, 100, 201, 201, 250)], "vp string, ts long")
    assert [tuple(r) for r in outages.silences(rows, ["vp"], 350, 100).collect()] == [("a", 100, 201)]
    assert outages.silences(rows, ["vp"], 351, 100).where("resumed_ts is null").count() == 1


SIGHTINGS = "goal string, record string, target string, ts long, vp string, key_class string, key_tag int"


def test_survival_counts_silent_resolvers_only_while_they_answer(spark):
    """One resolver stops answering before it updates, one never updates, and an old key is in use."""
    answers = {"a": [(10, 1), (20, 2)], "b": [(10, 1), (15, 1)], "c": [(20, 2)], "d": [(30, 2), (40, 2)], "e": [(60, 1)]}
    rows = [("pubdelay", "dnskey", "s", ts, "p", "257", tag) for ts, tag in ((0, 1), (5, 2), (90, 2))]
    rows += [("propdelay", "dnskey", "4", ts, vp, "257", tag) for vp, seen in answers.items() for ts, tag in seen]
    found = rollover.propagation_survival(spark.createDataFrame(rows, SIGHTINGS)).where("key_tag = 2").orderBy("seconds").collect()
    assert [(r.seconds, r.at_risk, r.updated) for r in found] == [(15, 4, 2), (25, 2, 1)]
    assert [r.waiting for r in found] == pytest.approx([1 / 2, 1 / 4])


def test_survival_equals_a_plain_estimate(spark, folder):
    sightings = reports.key_sightings(load_tables(spark, folder), new_run_dir(spark, "survival-test"))
    keys = {(r.record, r.key_class, r.key_tag): r for r in rollover.published_keys(sightings).collect()}
    times = defaultdict(lambda: [None, None])
    for s in sightings.where("goal = 'propdelay'").distinct().collect():
        for key, k in keys.items():
            if key[0] == s.record and k.published <= s.ts <= (k.withdrawn or s.ts):
                entry = times[s.record, s.target, *key[1:], s.vp]
                entry[1] = max(entry[1] or 0, s.ts - k.published)
                if (s.key_class, s.key_tag) == key[1:]:
                    entry[0] = min(s.ts - k.published, s.ts - k.published if entry[0] is None else entry[0])
    expected = []
    for series, group in itertools.groupby(sorted(times, key=str), key=lambda k: k[:-1]):
        spans = [times[k] for k in group]
        waiting = 1.0
        for seconds in sorted({first for first, _ in spans if first is not None}):
            at_risk = sum((last if first is None else first) >= seconds for first, last in spans)
            updated = sum(first == seconds for first, _ in spans)
            waiting *= 1 - updated / at_risk
            expected.append((*series, seconds, at_risk, updated, waiting))
    assert diff(map(tuple, rollover.propagation_survival(sightings).collect()), expected) is None


def test_change_points():
    split = visibility.split_levels
    assert split([5] * 40, 6, 1) == []
    assert split([0] * 7 + [50] * 9, 6, 20) == [(7, 0, 50)]
    assert split([0] * 5 + [50] * 9, 6, 20) == [(6, 50 / 6, 50)]
    assert split([0] * 7 + [19] * 9, 6, 20) == [] and split([], 6, 20) == [] and split([1] * 11, 6, 0) == []
    assert sorted(p for p, _, _ in split([0] * 10 + [90] * 10 + [30] * 10, 6, 20)) == [10, 20]


def test_change_points_of_the_report(spark, folder):
    report = jobs.propagation_report(spark, folder)
    found = visibility.share_change_points(report).collect()
    series = defaultdict(list)
    for r in report.where("share is not null").orderBy("bucket").collect():
        series[r.record, r.target, r.key_class, r.key_tag].append(r.share)
    changing = {k for k, v in series.items() if visibility.split_levels([round(s * 100) for s in v], 6, 2000)}
    assert {tuple(r)[:4] for r in found} == changing
    assert all(abs(r.share_before - r.share_after) >= 20 for r in found)


def test_every_incident_lists_the_changes_near_its_start(spark):
    incidents = [("4", 72000, 79200, 1, 50.0), ("6", 7200, 7200, 1, 30.0), ("4", 144000, 144000, 1, 26.0)]
    changes = [("dnskey", "s1", t, 0, ["257:1"], []) for t in (68399, 68400, 72000, 79199, 79200, 3600, 3599)]
    found = rollover.incident_causes(
        spark.createDataFrame(incidents, "target string, start_bucket long, end_bucket long, buckets long, peak_share double"),
        spark.createDataFrame(changes, "record string, target string, bucket long, previous_bucket long, added array<string>, removed array<string>"))
    assert found.columns == ["target", "start_bucket", "end_bucket", "peak_share", "record", "server", "change_bucket", "added", "removed"]
    assert sorted((r.start_bucket, r.change_bucket or 0) for r in found.collect()) == [
        (7200, 3600), (72000, 68400), (72000, 72000), (72000, 79199), (144000, 0)]


def test_every_incident_of_a_table_appears(spark, folder):
    found = {(r.target, r.start_bucket) for r in jobs.incident_causes(spark, folder).collect()}
    shares = jobs.trustchain_report(spark, folder)
    assert found == {(r.target, r.start_bucket) for r in jobs.trust.bogus_incidents(shares).collect()}


def test_overlap_is_exact_for_few_resolvers(spark, folder):
    """The last range is one day, and the first is given twice."""
    ranges = (("2026-03-02", "2026-03-15"), ("2026-03-02", "2026-03-15"), ("2026-03-05", "2026-03-05"))
    sightings = reports.key_sightings(load_tables(spark, folder), new_run_dir(spark, "overlap-test"), ["propdelay"]).collect()
    expected = []
    for first, last in sorted(set(ranges)):
        seen = defaultdict(set)
        for s in sightings:
            if first <= dt.datetime.fromtimestamp(s.ts, dt.timezone.utc).date().isoformat() <= last:
                seen[s.record, s.target, s.key_class, s.key_tag].add(s.vp)
        expected += [(dt.date.fromisoformat(first), dt.date.fromisoformat(last), *a, b[3], len(seen[a] & seen[b]), len(seen[a] | seen[b]))
                     for a in seen for b in seen if a[:3] == b[:3] and a[3] < b[3]]
    assert expected
    assert diff(map(tuple, jobs.key_overlap_sketches(spark, folder, ranges).collect()), expected) is None


def test_overlap_error_is_small_for_many_resolvers(spark):
    """100,000 resolvers, of which 40,000 return both keys, on different days."""
    rows = spark.range(100_000).selectExpr("'dnskey' as record", "'4' as target", "'257' as key_class", "id", "concat(id, '_r') as vp")
    days = [rows.where(part).selectExpr("*", f"{tag} as key_tag", f"{ts} as ts")
            for part, tag, ts in (("id < 70000", 1, 1772600000), ("id < 30000", 1, 1772700000), ("id >= 30000", 2, 1772800000))]
    found, = overlap.key_overlap(overlap.daily_sketches(days[0].unionByName(days[1]).unionByName(days[2])), overlap.RANGES[:1]).collect()
    assert abs(found.vps_both - 40_000) < 5_000 and abs(found.vps_either - 100_000) < 5_000
