"""Resolver address classes against Python's ipaddress module."""

import ipaddress

from rollwatch.operators.quality import address_class

# Addresses made up for the test, in several written forms.
ADDRESSES = ["8.8.8.8", "192.0.2.53", "10.0.0.1", "172.16.0.53", "172.32.0.1", "192.168.1.1", "127.0.0.1",
             "169.254.1.1", "::1", "0:0:0:0:0:0:0:1", "fe80::1", "FE80::A:1", "fd00::53", "fc12::1",
             "2001:db8:53::53", "2001:DB8:C::35", "2001:0db8:0000:0000:0000:0000:0000:0035", "::ffff:1.2.3.4",
             "999.1.1.1", "not-an-address", "", "1.2.3", "2001:db8::1::2", " 192.0.2.1 "]


def expected(text):
    try:
        ip = ipaddress.ip_address(text.strip())
    except ValueError:
        return "invalid"
    if ip.is_loopback:
        return "loopback"
    if ip.is_link_local:
        return "link_local"
    if isinstance(ip, ipaddress.IPv4Address) and any(ip in ipaddress.ip_network(n) for n in
                                                     ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")):
        return "private"
    if isinstance(ip, ipaddress.IPv6Address) and ip in ipaddress.ip_network("fc00::/7"):
        return "private"
    return "public"


def test_address_classes_match_ipaddress(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "a string")
    got = {r.a: r.c for r in df.select("a", address_class("a").alias("c")).collect()}
    assert got == {a: expected(a) for a in ADDRESSES}


def test_resolver_address_classes_on_tables(spark, data_root):
    import os
    from collections import Counter
    from rollwatch.operators import facts as facts_ops
    from rollwatch.plans import jobs
    from rollwatch.sources import load_tables
    data_dir = os.path.join(data_root, "odd")
    t = load_tables(spark, data_dir)
    facts = facts_ops.stored_facts(t.measurement_data)
    obs = [r for goal in ("propdelay", "trustchain")
           for r in facts_ops.observations(facts, t.measurements, t.excluded_vps, goal).collect()]
    vps, counts = {}, Counter()
    for r in obs:
        key = (r.monitoring_goal, r.target, expected(r.vp.split("_", 1)[1] if "_" in r.vp else r.vp))
        vps.setdefault(key, set()).add(r.vp)
        counts[key] += 1
    got = {(r.goal, r.target, r.address_class): (r.vps, r.facts)
           for r in jobs.resolver_address_classes(spark, data_dir).collect()}
    assert got == {k: (len(v), counts[k]) for k, v in vps.items()}


def test_resolver_family_mismatch_on_tables(spark, data_root):
    import os
    from rollwatch.operators import facts as facts_ops
    from rollwatch.plans import jobs
    from rollwatch.sources import load_tables
    data_dir = os.path.join(data_root, "odd")
    t = load_tables(spark, data_dir)
    facts = facts_ops.stored_facts(t.measurement_data)
    expected = {}
    for goal in ("propdelay", "trustchain"):
        for r in facts_ops.observations(facts, t.measurements, t.excluded_vps, goal).collect():
            resolver = r.vp.split("_", 1)[1] if "_" in r.vp else r.vp
            if ("6" if ":" in resolver else "4") == r.target:
                continue
            key = (r.monitoring_goal, r.target, r.vp, resolver)
            n, lo, hi = expected.get(key, (0, r.ts, r.ts))
            expected[key] = (n + 1, min(lo, r.ts), max(hi, r.ts))
    got = {(r.goal, r.target, r.vp, r.resolver): (r.facts, r.first_ts, r.last_ts)
           for r in jobs.resolver_family_mismatch(spark, data_dir).collect()}
    assert got == expected
    assert len(got) > 0
