"""rollwatch: Spark jobs that follow a DNSSEC key rollover through DNS measurements.

Raw probe results are decoded into typed facts, kept in a de-duplicated fact store, and
analysed as Spark DataFrame plans: how widely each DNSKEY and DS record is seen at the
authoritative servers and at recursive resolvers, which resolvers validate the chain of
trust, and which vantage points are unreliable and should be excluded.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming"]
