"""Reference SQL for DuckDB, by query name.

Each text computes what the job of the same name returns, over the tables registered as
views under their names; the tests compare both. Queries that decode DNS messages, estimate
(sketches) or write have no entry.
"""

from __future__ import annotations

from rollwatch.operators import facts, quality, responses, trust, visibility


def reference_sql() -> dict[str, str]:
    return {
        "explode_responses": responses.EXPLODE_RESPONSES_SQL,
        "stored_facts": facts.STORED_FACTS_SQL,
        "select_measurements": facts.SELECT_MEASUREMENTS_SQL,
        "observations_in_range": facts.OBSERVATIONS_IN_RANGE_SQL,
        "high_water_marks": facts.HIGH_WATER_MARKS_SQL,
        "refresh_ranges": facts.REFRESH_RANGES_SQL,
        "oldest_measurement": facts.OLDEST_MEASUREMENT_SQL,
        "nameserver_addresses": facts.NAMESERVER_ADDRESSES_SQL,
        "register_measurements": facts.REGISTER_MEASUREMENTS_SQL,
        "stop_measurements": facts.STOP_MEASUREMENTS_SQL,
        "export_observations": facts.EXPORT_OBSERVATIONS_SQL,
        "publication_visibility": visibility.PUBLICATION_VISIBILITY_SQL,
        "propagation_visibility": visibility.PROPAGATION_VISIBILITY_SQL,
        "responding_vps": visibility.RESPONDING_VPS_SQL,
        "key_share": visibility.KEY_SHARE_SQL,
        "relative_visibility": visibility.RELATIVE_VISIBILITY_SQL,
        "densified_key_series": visibility.DENSIFIED_KEY_SERIES_SQL,
        "server_key_visibility": visibility.SERVER_KEY_VISIBILITY_SQL,
        "key_class_census": visibility.KEY_CLASS_CENSUS_SQL,
        "return_code_matrix": trust.RETURN_CODE_MATRIX_SQL,
        "vp_trust_states": trust.VP_TRUST_STATES_SQL,
        "trust_state_counts": trust.TRUST_STATE_COUNTS_SQL,
        "trust_state_shares": trust.TRUST_STATE_SHARES_SQL,
        "trust_coverage": trust.TRUST_COVERAGE_SQL,
        "ground_truth_vps": trust.GROUND_TRUTH_VPS_SQL,
        "resolver_trust_summary": trust.RESOLVER_TRUST_SUMMARY_SQL,
        "vp_state_changes": trust.VP_STATE_CHANGES_SQL,
        "bogus_incidents": trust.BOGUS_INCIDENTS_SQL,
        "merge_exclusions": trust.MERGE_EXCLUSIONS_SQL,
        "exclusion_fixpoint": trust.EXCLUSION_FIXPOINT_SQL,
        "measurement_health": quality.MEASUREMENT_HEALTH_SQL,
        "missing_rounds": quality.MISSING_ROUNDS_SQL,
        "late_arrivals": quality.LATE_ARRIVALS_SQL,
        "duplicate_results": quality.DUPLICATE_RESULTS_SQL,
        "orphan_results": quality.ORPHAN_RESULTS_SQL,
        "vp_inventory": quality.VP_INVENTORY_SQL,
        "exclusion_audit": quality.EXCLUSION_AUDIT_SQL,
        "exclusion_impact": quality.EXCLUSION_IMPACT_SQL,
        "daily_fact_volume": quality.DAILY_FACT_VOLUME_SQL,
        "resolver_family_mismatch": quality.RESOLVER_FAMILY_MISMATCH_SQL,
    }
