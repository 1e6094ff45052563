"""Ready-to-run jobs over a folder of measurement tables.

Each function takes a session and the folder holding ``probe_results``, ``measurements``,
``measurement_data``, ``excluded_vps`` and ``nameservers`` (Parquet), and returns the
result as a DataFrame. Jobs that write (the fact store, snapshots, exports) write into a
fresh folder under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.functions.columns import key_class
from rollwatch.operators import facts as facts_ops
from rollwatch.operators import (bitmaps, corrections, keys, outages, overlap, quality, responses, rollover, signing, trust,
                                 visibility)
from rollwatch.plans import monitor, reports, store, summary
from rollwatch.session import new_run_dir
from rollwatch.sources.tables import Tables, load_tables

PUB, PROP, TRUST = "pubdelay", "propdelay", "trustchain"
KEY_RECORDS = ["dnskey", "ds"]


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables(spark, data_dir)


def _facts(t: Tables, dedupe: bool = True) -> DataFrame:
    return facts_ops.stored_facts(t.measurement_data, dedupe)


def _obs(t: Tables, goal: str | list[str], records=None, dedupe: bool = True) -> DataFrame:
    return facts_ops.observations(_facts(t, dedupe), t.measurements, t.excluded_vps, goal, records)


def _key_rows(t: Tables, goal: str | list[str]) -> DataFrame:
    """Key rows for analyses that take distinct counts, minima and maxima only, so repeated
    facts need not be removed first."""
    return visibility.key_rows(_obs(t, goal, KEY_RECORDS, dedupe=False))


def _all_key_rows(t: Tables) -> DataFrame:
    return _key_rows(t, [PUB, PROP])


# Raw results and decoding

def explode_responses(spark, data_dir):
    """One row per DNS response carrying a message, with its vantage point and result time."""
    return responses.explode_responses(_tables(spark, data_dir).probe_results)


def decode_responses(spark, data_dir):
    """Every message decoded into its return code and answer records, or flagged malformed."""
    return responses.decode_responses(_tables(spark, data_dir).probe_results)


def dnskey_key_tags(spark, data_dir):
    """Each distinct DNSKEY record seen (any owner) with its key tag and the responses carrying it."""
    return responses.dnskey_key_tags(_tables(spark, data_dir).probe_results)


def dnskey_observations(spark, data_dir):
    """The zone's DNSKEY answers: one row per key seen by a VP at a time."""
    return responses.dnskey_observations(_tables(spark, data_dir).probe_results)


def ds_observations(spark, data_dir):
    """The zone's DS answers: one row per key tag seen by a VP at a time."""
    return responses.ds_observations(_tables(spark, data_dir).probe_results)


def trust_return_codes(spark, data_dir):
    """Header return code of each readable trust-chain response, with test domain and IP version."""
    t = _tables(spark, data_dir)
    return responses.trust_return_codes(t.probe_results, t.measurements)


def decoded_facts(spark, data_dir):
    """Typed facts of registered measurements, decoded from the raw results, each once."""
    t = _tables(spark, data_dir)
    return responses.decoded_facts(t.probe_results, t.measurements)


def quarantined_messages(spark, data_dir):
    """Responses whose message cannot be decoded, with the raw text and the reason."""
    return responses.quarantined_messages(_tables(spark, data_dir).probe_results)


def orphan_results(spark, data_dir):
    """Raw results of measurement ids missing from the registry, per id."""
    t = _tables(spark, data_dir)
    return quality.orphan_results(t.probe_results, t.measurements)


def vp_reliability(spark, data_dir):
    """Per VP: responses, errors, missing and unreadable messages, and return codes."""
    return quality.vp_reliability(_tables(spark, data_dir).probe_results)


def measurement_health(spark, data_dir):
    """Per measurement id: volume, distinct results and probes, time span, late downloads, registration."""
    t = _tables(spark, data_dir)
    return quality.measurement_health(t.probe_results, t.measurements)


def missing_rounds(spark, data_dir):
    """Query rounds of each registered measurement in which no probe delivered a result."""
    t = _tables(spark, data_dir)
    return quality.missing_rounds(t.probe_results, t.measurements)


def late_arrivals(spark, data_dir):
    """Download delay per measurement against the five-minute refresh overlap."""
    return quality.late_arrivals(_tables(spark, data_dir).probe_results)


def duplicate_results(spark, data_dir):
    """Exact repeats and re-downloads of raw results per measurement."""
    return quality.duplicate_results(_tables(spark, data_dir).probe_results)


def vp_inventory(spark, data_dir):
    """Every VP seen in responses: probe, address, IP version, active period, measurements."""
    return quality.vp_inventory(_tables(spark, data_dir).probe_results)


# The fact store and the registry

def stored_facts(spark, data_dir):
    """The exported fact store parsed into typed facts, each fact once."""
    return _facts(_tables(spark, data_dir))


def ingest_results(spark, data_dir, zone=responses.DEFAULT_ZONE):
    """Decode all raw results, quarantine unreadable messages and append new facts to a fresh
    store; returns the facts added."""
    t = _tables(spark, data_dir)
    run = new_run_dir(spark, "ingest")
    fact_store = store.FactStore(spark, f"{run}/store", seed=t.measurement_data)
    return store.ingest(t.probe_results, t.measurements, fact_store, run, zone)


def refresh_store(spark, data_dir, stop=None, lookback=300, zone=responses.DEFAULT_ZONE):
    """Load raw results after each measurement's high-water mark (five-minute overlap), decode
    and append; returns the facts added."""
    t = _tables(spark, data_dir)
    run = new_run_dir(spark, "refresh")
    fact_store = store.FactStore(spark, f"{run}/store", seed=t.measurement_data)
    return store.refresh(t.probe_results, t.measurements, fact_store, run, stop, lookback, zone)


def append_observations(spark, data_dir, zone=responses.DEFAULT_ZONE):
    """The fact store after appending all decoded facts, each fact once. The exported facts are
    imported first, so the partitioned store holds them all."""
    t = _tables(spark, data_dir)
    run = new_run_dir(spark, "append")
    fact_store = store.FactStore(spark, f"{run}/store", seed=t.measurement_data)
    fact_store.import_seed()
    store.ingest(t.probe_results, t.measurements, fact_store, run, zone)
    return fact_store.read()


def select_measurements(spark, data_dir, goal=PUB, record="dnskey", running_only=False):
    """Registered measurements of one goal and record type."""
    return facts_ops.select_measurements(_tables(spark, data_dir).measurements, goal, record, running_only)


def observations_in_range(spark, data_dir, goal=PROP, record="dnskey", start=1772668800, stop=1772755199):
    """Stored facts of the chosen measurements in a time range, without excluded VPs."""
    t = _tables(spark, data_dir)
    return facts_ops.observations(_facts(t), t.measurements, t.excluded_vps, goal, record, start, stop)


def high_water_marks(spark, data_dir):
    """Latest stored result time per registered measurement, at or after its registration."""
    t = _tables(spark, data_dir)
    return facts_ops.high_water_marks(t.measurements, _facts(t, dedupe=False))


def refresh_ranges(spark, data_dir, stop=None, lookback=300):
    """Result times to load next per measurement."""
    t = _tables(spark, data_dir)
    if stop is None:
        stop = store.latest_result_time(t.probe_results)
    return facts_ops.refresh_ranges(facts_ops.high_water_marks(t.measurements, _facts(t, dedupe=False)), stop,
                                    lookback)


def oldest_measurement(spark, data_dir):
    """The measurement registered first."""
    return facts_ops.oldest_measurement(_tables(spark, data_dir).measurements)


def merge_exclusions(spark, data_dir):
    """The exclusion set with the VPs that fail validation added; writes the merged set."""
    t = _tables(spark, data_dir)
    states = trust.vp_trust_states(trust.return_code_matrix(_obs(t, TRUST)))
    merged = facts_ops.merge_exclusions(t.excluded_vps, trust.ground_truth_vps(states))
    return store.write_snapshot(merged, f"{new_run_dir(spark, 'exclusions')}/excluded_vps")


def nameserver_addresses(spark, data_dir):
    """Configured name servers expanded to one address per row, with IP version and record type."""
    return facts_ops.nameserver_addresses(_tables(spark, data_dir).nameservers)


# Measurements created in the example run of the registry update.
EXAMPLE_NEW_MEASUREMENTS = [(80214200, "pubdelay", "dnskey", "192.0.2.54"),
                            (80214001, "pubdelay", "dnskey", "192.0.2.53")]


def register_measurements(spark, data_dir, now=1773619200, new=None):
    """The registry after adding new measurements as running; writes the new snapshot."""
    t = _tables(spark, data_dir)
    rows = spark.createDataFrame(new or EXAMPLE_NEW_MEASUREMENTS,
                                 "msm_id bigint, monitoring_goal string, query_type string, target string")
    updated = facts_ops.register_measurements(t.measurements, rows, now)
    return store.write_snapshot(updated, f"{new_run_dir(spark, 'registry')}/measurements", one_file=True)


def stop_measurements(spark, data_dir, goal=PROP, record="dnskey"):
    """The registry with the running measurements of one goal and record stopped; writes the new snapshot."""
    t = _tables(spark, data_dir)
    updated = facts_ops.stop_measurements(t.measurements, goal, record)
    return store.write_snapshot(updated, f"{new_run_dir(spark, 'registry')}/measurements", one_file=True)


def export_observations(spark, data_dir):
    """Facts in export form (JSON payload), written as one export ordered by measurement and time."""
    t = _tables(spark, data_dir)
    facts = _obs(t, [PUB, PROP, TRUST])
    return store.export(facts, f"{new_run_dir(spark, 'export')}/measurement_data")


def monitoring_runs(spark, data_dir, runs=(1773273600, 1773446400, 1773619200), judge_until=1772582400, store_path=None):
    """Run the monitor at several times on one lasting store, each run loading only new results; logs
    what every run did. ``store_path`` continues an existing store."""
    t = _tables(spark, data_dir)
    run = new_run_dir(spark, "monitor")
    lasting = monitor.open_store(spark, store_path or f"{run}/store", t.measurement_data, t.excluded_vps)
    return monitor.monitoring_runs(t.probe_results, t.measurements, lasting, list(runs), run, judge_until)


# Reports
#
# Reports with a ``store_path`` keep facts and exclusions there from one call to the next.

def publication_report(spark, data_dir, start=None, stop=None, record=None, store_path=None):
    """Key visibility per 300 s bucket, server, key class and tag, with shares, after refreshing the
    store. ``record`` limits the report to "dnskey" or "ds"."""
    return reports.key_report(_tables(spark, data_dir), new_run_dir(spark, "publication"), PUB,
                              record or KEY_RECORDS, start, stop, store_path=store_path)


def propagation_report(spark, data_dir, start=None, stop=None, record=None, store_path=None):
    """Key visibility per TTL bucket, IP version, key class and tag, with shares, after refreshing the
    store. ``record`` limits the report to "dnskey" or "ds"."""
    return reports.key_report(_tables(spark, data_dir), new_run_dir(spark, "propagation"), PROP,
                              record or KEY_RECORDS, start, stop, store_path=store_path)


def trustchain_report(spark, data_dir, start=None, stop=None, store_path=None):
    """Secure, insecure and bogus resolvers per two-TTL bucket and IP version, after refreshing the store."""
    return reports.trustchain_report(_tables(spark, data_dir), new_run_dir(spark, "trustchain"), start, stop, store_path=store_path)


def groundtruth_run(spark, data_dir, start=None, stop=None, store_path=None):
    """Add resolvers that already fail validation to the exclusion set, after refreshing the store."""
    return reports.groundtruth_run(_tables(spark, data_dir), new_run_dir(spark, "groundtruth"), start, stop,
                                   store_path=store_path)


def rollover_session(spark, data_dir, start=1772582400, store_path=None):
    """Exclude resolvers that fail before ``start`` (epoch seconds), then report keys and trust states without them."""
    return reports.rollover_session(_tables(spark, data_dir), new_run_dir(spark, "session"), start, store_path=store_path)


def trust_corrections(spark, data_dir, runs=corrections.RUNS):
    """Figures of closed trust-chain buckets that late results changed from one daily run to the next."""
    t = _tables(spark, data_dir)
    answers = corrections.first_answers(t.probe_results, t.measurements, t.excluded_vps)
    return corrections.trust_corrections(answers, runs)


def key_report_json(spark, data_dir):
    """The key visibility reports as one nested JSON document per goal, record and bucket."""
    rows = reports.key_reports(_tables(spark, data_dir), new_run_dir(spark, "key-reports"), [PUB, PROP])
    return reports.key_report_json(rows)


def trust_report_json(spark, data_dir):
    """The trust-chain report as one JSON document per bucket."""
    return reports.trust_report_json(trustchain_report(spark, data_dir))


# Rollover checks

def key_rollover_phases(spark, data_dir):
    """Per key, when it was published, when every resolver had returned it and when it was withdrawn."""
    return rollover.key_rollover_phases(reports.key_sightings(_tables(spark, data_dir), new_run_dir(spark, "phases")))


def ds_swap_safety(spark, data_dir, ttl=3600):
    """Per key-signing key, whether its DS was published or the key dropped before caches could catch up."""
    t = _tables(spark, data_dir)
    return rollover.ds_swap_safety(reports.key_sightings(t, new_run_dir(spark, "swap"), [PUB]), ttl)


def bogus_diagnosis(spark, data_dir):
    """Every bogus resolver with the DS and keys it last returned, and whether the rollover broke it."""
    t = _tables(spark, data_dir)
    _, states = reports.trustchain_states(t, new_run_dir(spark, "diagnosis-states"))
    return rollover.bogus_diagnosis(states, reports.key_sightings(t, new_run_dir(spark, "diagnosis-keys"), [PROP]))


def propagation_survival(spark, data_dir):
    """Share of resolvers still waiting for each published key over time; those that stopped answering are censored."""
    return rollover.propagation_survival(reports.key_sightings(_tables(spark, data_dir), new_run_dir(spark, "survival")))


def share_change_points(spark, data_dir, min_buckets=6, min_shift=20.0):
    """Moments at which a key's share among resolvers shifts lastingly."""
    return visibility.share_change_points(propagation_report(spark, data_dir), min_buckets, min_shift)


def incident_causes(spark, data_dir, ttl=3600):
    """The key and DS changes just before each incident of bogus resolvers."""
    return reports.incident_causes(_tables(spark, data_dir), new_run_dir(spark, "causes"), ttl=ttl)


# Signatures and DS digests

def signature_inventory(spark, data_dir, zone=responses.DEFAULT_ZONE):
    """Which keys sign the zone's key records at each server, since when, and how close they came to expiry."""
    t = _tables(spark, data_dir)
    return signing.signature_inventory(t.probe_results, t.measurements, zone)


def ds_digest_check(spark, data_dir, zone=responses.DEFAULT_ZONE):
    """DS records served by the parent against those that the served key-signing keys call for."""
    t = _tables(spark, data_dir)
    return signing.ds_digest_check(t.probe_results, t.measurements, zone)


def cache_expiry(spark, data_dir, zone=responses.DEFAULT_ZONE):
    """When the last cached key set without a new key, or with a dropped one, ran out."""
    t = _tables(spark, data_dir)
    copies = signing.cached_copies(t.probe_results, t.measurements, t.excluded_vps, zone)
    return signing.cache_expiry(store.materialize(copies, f"{new_run_dir(spark, 'cache-expiry')}/copies"))


def key_overlap_sketches(spark, data_dir, ranges=overlap.RANGES):
    """Estimated resolvers that returned both the old and the new key in each range of days."""
    return reports.key_overlap(_tables(spark, data_dir), new_run_dir(spark, "overlap"), ranges)


def vp_outages(spark, data_dir, gap=outages.GAP):
    """Silent periods of every vantage point, and whether its whole probe was silent."""
    return outages.vp_outages(_tables(spark, data_dir).probe_results, gap)


# Key visibility

def publication_visibility(spark, data_dir, width=visibility.PUBLICATION_WIDTH):
    """Distinct VPs per 300 s bucket, server, key class and key tag."""
    rows = visibility.key_rows(_obs(_tables(spark, data_dir), PUB, KEY_RECORDS), width)
    return visibility.visibility(rows).drop("goal")


def propagation_visibility(spark, data_dir):
    """Distinct resolver VPs per TTL bucket, IP version, key class and key tag."""
    return visibility.visibility(_key_rows(_tables(spark, data_dir), PROP)).drop("goal")


def responding_vps(spark, data_dir):
    """VPs that returned any key of a class, per bucket and target: the share denominator."""
    return visibility.responding_vps(_all_key_rows(_tables(spark, data_dir)))


def key_share(spark, data_dir):
    """Each key's share of the VPs that answered its class."""
    rows = _all_key_rows(_tables(spark, data_dir))
    return visibility.key_share(visibility.visibility(rows), visibility.responding_vps(rows))


def relative_visibility(spark, data_dir):
    """Each key's VP count relative to the most-seen key of its class."""
    return visibility.relative_visibility(visibility.visibility(_all_key_rows(_tables(spark, data_dir))))


def densified_key_series(spark, data_dir):
    """Every key series in every bucket with data, zero where the key was not seen."""
    return visibility.densified_key_series(_all_key_rows(_tables(spark, data_dir)))


def key_series_wide(spark, data_dir):
    """The dense key series as a wide table, one column per series."""
    # The pivot first finds the series names, then pivots: the dense series are written once
    # so that both passes read the same small table instead of recomputing it.
    dense = visibility.densified_key_series(_all_key_rows(_tables(spark, data_dir)))
    dense = store.materialize(dense, f"{new_run_dir(spark, 'key-series')}/dense")
    return visibility.key_series_wide(dense)


def server_key_visibility(spark, data_dir):
    """Publication visibility labelled with each server's host name."""
    t = _tables(spark, data_dir)
    vis = visibility.visibility(_key_rows(t, PUB))
    return visibility.server_key_visibility(vis, facts_ops.nameserver_addresses(t.nameservers))


def vp_bitmaps(spark, data_dir, widths=bitmaps.WIDTHS, summary_path=None):
    """Exact key visibility in buckets of several widths, from a lasting summary that each refresh extends.
    ``summary_path`` continues an existing summary."""
    return summary.summarised_visibility(_tables(spark, data_dir), new_run_dir(spark, "summary"), widths, path=summary_path)


def key_class_census(spark, data_dir):
    """Facts, VPs and tags per key class, showing which classes reports leave out."""
    t = _tables(spark, data_dir)
    obs = _obs(t, [PUB, PROP], KEY_RECORDS)
    return visibility.key_class_census(obs)


def approx_publication_visibility(spark, data_dir):
    """Publication visibility estimated with HyperLogLog++ sketches."""
    return keys.approx_visibility(_key_rows(_tables(spark, data_dir), PUB)).drop("goal")


# Key timelines

def _shares(t: Tables, goal: str) -> DataFrame:
    rows = _key_rows(t, goal)
    return visibility.key_share(visibility.visibility(rows), visibility.responding_vps(rows))


def publication_delay(spark, data_dir):
    """When each key was first and last seen at each server, and first and last seen by every VP."""
    return keys.key_delay(_shares(_tables(spark, data_dir), PUB))


def propagation_delay(spark, data_dir):
    """When resolvers first and last returned each key, and when all of them did, with its publication time."""
    t = _tables(spark, data_dir)
    return keys.propagation_delay(_shares(t, PROP), _key_rows(t, PUB))


def vp_key_first_seen(spark, data_dir):
    """First and last time each resolver VP returned each key."""
    return keys.vp_key_first_seen(_key_rows(_tables(spark, data_dir), PROP))


def propagation_lag_quantiles(spark, data_dir):
    """Quantiles of the lag between a key's publication and each resolver VP first returning it."""
    t = _tables(spark, data_dir)
    return keys.propagation_lag_quantiles(keys.vp_key_first_seen(_key_rows(t, PROP)), _key_rows(t, PUB))


def stale_vps(spark, data_dir, ttl=3600):
    """Resolver VPs still returning a key more than a TTL after every server withdrew it."""
    t = _tables(spark, data_dir)
    return keys.stale_vps(keys.vp_key_first_seen(_key_rows(t, PROP)), _key_rows(t, PUB), ttl)


def server_key_consistency(spark, data_dir):
    """Whether all servers served the same key set in each publication bucket."""
    return keys.server_key_consistency(visibility.visibility(_key_rows(_tables(spark, data_dir), PUB)))


def key_set_changes(spark, data_dir):
    """Buckets where a server's key set changed, with the keys added and removed."""
    return keys.key_set_changes(visibility.visibility(_key_rows(_tables(spark, data_dir), PUB)))


def ds_dnskey_mismatch(spark, data_dir):
    """Buckets where the parent publishes a DS tag that a child server does not serve as a KSK."""
    return keys.ds_dnskey_mismatch(_key_rows(_tables(spark, data_dir), PUB))


def key_inventory(spark, data_dir):
    """Every key and DS tag observed, with first and last sighting and how widely it was seen."""
    t = _tables(spark, data_dir)
    obs = _obs(t, [PUB, PROP], KEY_RECORDS)
    rows = obs.select(F.col("monitoring_goal").alias("goal"), key_class("flags").alias("key_class"),
                      "key_tag", "algorithm", "ts", "vp")
    return keys.key_inventory(rows)


# Trust chain

def _states(t: Tables) -> DataFrame:
    return trust.vp_trust_states(trust.return_code_matrix(_obs(t, TRUST)))


def return_code_matrix(spark, data_dir, ttl_dnskey=3600):
    """Trust-chain responses per bucket, IP version and VP by test domain and return code."""
    return trust.return_code_matrix(_obs(_tables(spark, data_dir), TRUST), ttl_dnskey)


def vp_trust_states(spark, data_dir):
    """Each VP's trust state per bucket and IP version."""
    return _states(_tables(spark, data_dir))


def trust_state_counts(spark, data_dir):
    """VPs per bucket, IP version and trust state, zero where none."""
    return trust.trust_state_counts(_states(_tables(spark, data_dir)))


def trust_state_shares(spark, data_dir):
    """Each trust state's share of the classified VPs."""
    return trust.trust_state_shares(trust.trust_state_counts(_states(_tables(spark, data_dir))))


def trust_coverage(spark, data_dir):
    """Whether the trust-chain data span enough buckets to classify resolvers."""
    return trust.trust_coverage(trust.return_code_matrix(_obs(_tables(spark, data_dir), TRUST)))


def ground_truth_vps(spark, data_dir):
    """VPs bogus or inconsistent in any bucket."""
    return trust.ground_truth_vps(_states(_tables(spark, data_dir)))


def resolver_trust_summary(spark, data_dir):
    """Trust states per resolver address across all probes using it."""
    return trust.resolver_trust_summary(_states(_tables(spark, data_dir)))


def vp_state_changes(spark, data_dir):
    """Every change of a VP's trust state between its classified buckets."""
    return trust.vp_state_changes(_states(_tables(spark, data_dir)))


def bogus_incidents(spark, data_dir, threshold=25.0, width=7200):
    """Runs of consecutive buckets in which the bogus share stays above a threshold."""
    shares = trust.trust_state_shares(trust.trust_state_counts(_states(_tables(spark, data_dir))))
    return trust.bogus_incidents(shares, threshold, width)


def exclusion_fixpoint(spark, data_dir):
    """Ground truth repeated with the growing exclusion set until a round adds no VP; writes the final set."""
    t = _tables(spark, data_dir)
    return reports.exclusion_fixpoint(_facts(t), t.measurements, t.excluded_vps,
                                      new_run_dir(spark, "fixpoint"))


# Exclusions and volume

def exclusion_audit(spark, data_dir):
    """Facts matched by each exclusion entry as written and as trimmed."""
    t = _tables(spark, data_dir)
    return quality.exclusion_audit(t.excluded_vps, _facts(t))


def exclusion_impact(spark, data_dir):
    """Facts and VPs the exclusion set removes, per goal and record."""
    t = _tables(spark, data_dir)
    return quality.exclusion_impact(_facts(t), t.measurements, t.excluded_vps)


def resolver_address_classes(spark, data_dir):
    """VPs and facts per goal, IP version and class of the resolver address."""
    t = _tables(spark, data_dir)
    obs = _obs(t, [PROP, TRUST])
    return quality.resolver_address_classes(obs)


def resolver_family_mismatch(spark, data_dir):
    """Resolver VPs whose address family differs from their measurement's IP version."""
    t = _tables(spark, data_dir)
    obs = _obs(t, [PROP, TRUST])
    return quality.resolver_family_mismatch(obs)


def daily_fact_volume(spark, data_dir):
    """Facts, VPs and measurements per goal, record type and UTC day."""
    return quality.daily_fact_volume(_facts(_tables(spark, data_dir)))
