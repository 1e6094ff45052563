"""Laws that hold for any input: row order and partitioning do not change results, shares
stay within their bounds, and a second ground-truth pass adds nothing."""

import os

import pytest
from pyspark.sql import functions as F

from rollwatch.operators import facts as facts_ops
from rollwatch.operators import responses, trust, visibility
from rollwatch.sources import load_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "odd"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_partitioning_and_order_do_not_matter(spark, tables):
    raw = tables.probe_results
    shuffled = raw.repartition(7).orderBy(F.rand(seed=3))
    assert rows(responses.decoded_facts(raw, tables.measurements)) == \
        rows(responses.decoded_facts(shuffled, tables.measurements))
    facts = facts_ops.stored_facts(tables.measurement_data)
    facts_shuffled = facts_ops.stored_facts(tables.measurement_data.repartition(5).orderBy(F.rand(seed=5)))
    for goal in ("pubdelay", "propdelay"):
        a = visibility.visibility(visibility.key_rows(facts_ops.observations(
            facts, tables.measurements, tables.excluded_vps, goal, ["dnskey", "ds"])))
        b = visibility.visibility(visibility.key_rows(facts_ops.observations(
            facts_shuffled, tables.measurements, tables.excluded_vps, goal, ["dnskey", "ds"])))
        assert rows(a) == rows(b)


def test_share_bounds(spark, tables):
    facts = facts_ops.stored_facts(tables.measurement_data)
    keyrows = visibility.key_rows(facts_ops.union_observations(*[
        facts_ops.observations(facts, tables.measurements, tables.excluded_vps, g, ["dnskey", "ds"])
        for g in ("pubdelay", "propdelay")]))
    vis = visibility.visibility(keyrows)
    shares = visibility.key_share(vis, visibility.responding_vps(keyrows))
    assert shares.where((F.col("share") <= 0) | (F.col("share") > 100) | F.col("share").isNull()).count() == 0
    rel = visibility.relative_visibility(vis)
    assert rel.where((F.col("relative") <= 0) | (F.col("relative") > 100)).count() == 0
    top = rel.groupBy("goal", "record", "bucket", "target", "key_class").agg(F.max("relative").alias("m"))
    assert top.where(F.col("m") != 100.0).count() == 0


def test_second_ground_truth_pass_adds_nothing(spark, tables):
    facts = facts_ops.stored_facts(tables.measurement_data)

    def failing(excluded):
        obs = facts_ops.observations(facts, tables.measurements, excluded, "trustchain")
        return trust.ground_truth_vps(trust.vp_trust_states(trust.return_code_matrix(obs)))

    merged = facts_ops.merge_exclusions(tables.excluded_vps, failing(tables.excluded_vps))
    assert failing(merged).count() == 0
    again = facts_ops.merge_exclusions(merged, failing(merged))
    assert again.count() == merged.count()
    insecure_only = (trust.vp_trust_states(trust.return_code_matrix(facts_ops.observations(
        facts, tables.measurements, tables.excluded_vps, "trustchain")))
        .groupBy("vp").agg(F.collect_set("state").alias("s"))
        .where(F.array_contains("s", "insecure") & (F.size("s") == 1)).select("vp"))
    assert insecure_only.join(merged, "vp", "left_semi").count() == 0
