"""Each job equals the DuckDB statement of its result, on the odd tables (nulls, repeats, junk)."""

import pytest

from emberflow.plans import checks, dimensions, ingest, profiles, staging, warehouse
from emberflow.sources import feed
from oracle import assert_same

CASES = [
    (staging.stage_incidents_job, staging.STAGED_CODE_PAIRS_SQL),
    (dimensions.action_dim_job, dimensions.ACTION_DIM_SQL),
    (dimensions.factor_dim_job, dimensions.FACTOR_DIM_SQL),
    (dimensions.situation_dim_job, dimensions.SITUATION_DIM_SQL),
    (dimensions.location_dim_job, dimensions.LOCATION_DIM_SQL),
    (dimensions.incident_fact_job, dimensions.INCIDENT_FACT_SQL),
    (dimensions.calendar_dim_job, dimensions.CALENDAR_DIM_SQL),
    (checks.code_label_conflicts_job, checks.CODE_LABEL_CONFLICTS_SQL),
    (checks.code_frequencies_job, checks.CODE_FREQUENCIES_SQL),
    (checks.off_calendar_incidents_job, checks.OFF_CALENDAR_INCIDENTS_SQL),
    (checks.location_key_collisions_job, checks.LOCATION_KEY_COLLISIONS_SQL),
    (checks.check_foreign_keys_job, checks.CHECK_FOREIGN_KEYS_SQL),
    (profiles.battalion_monthly_workload_job, profiles.BATTALION_MONTHLY_WORKLOAD_SQL),
    (profiles.neighborhood_yearly_trend_job, profiles.NEIGHBORHOOD_YEARLY_TREND_SQL),
    (profiles.station_area_load_job, profiles.STATION_AREA_LOAD_SQL),
    (profiles.mutual_aid_share_job, profiles.MUTUAL_AID_SHARE_SQL),
    (profiles.response_times_by_battalion_job, profiles.RESPONSE_TIMES_BY_BATTALION_SQL),
    (profiles.multi_alarm_fires_job, profiles.MULTI_ALARM_FIRES_SQL),
    (profiles.hourly_pattern_job, profiles.HOURLY_PATTERN_SQL),
    (profiles.casualty_incidents_job, profiles.CASUALTY_INCIDENTS_SQL),
    (profiles.repeat_locations_job, profiles.REPEAT_LOCATIONS_SQL),
    (profiles.exposure_groups_job, profiles.EXPOSURE_GROUPS_SQL),
    (profiles.raw_cursor_job, profiles.RAW_CURSOR_SQL),
    (profiles.changes_since_cursor_job, profiles.CHANGES_SINCE_CURSOR_SQL),
    (profiles.incident_duration_by_situation_job, profiles.INCIDENT_DURATION_BY_SITUATION_SQL),
    (profiles.loss_by_property_use_job, profiles.LOSS_BY_PROPERTY_USE_SQL),
    (profiles.detector_effectiveness_job, profiles.DETECTOR_EFFECTIVENESS_SQL),
    (profiles.sprinkler_performance_job, profiles.SPRINKLER_PERFORMANCE_SQL),
    (profiles.ignition_cause_by_year_job, profiles.IGNITION_CAUSE_BY_YEAR_SQL),
    (profiles.coordinate_coverage_job, profiles.COORDINATE_COVERAGE_SQL),
    (profiles.daily_incident_counts_job, profiles.DAILY_INCIDENT_COUNTS_SQL),
    (checks.check_unique_job, checks.CHECK_UNIQUE_SQL),
    (checks.check_not_null_job, checks.CHECK_NOT_NULL_SQL),
    (checks.check_primary_keys_job, checks.CHECK_PRIMARY_KEYS_SQL),
    (warehouse.quality_gate_job, checks.QUALITY_GATE_SQL),
    (ingest.duplicate_deliveries_job, ingest.DUPLICATE_DELIVERIES_SQL),
    (profiles.name_variants_job, profiles.NAME_VARIANTS_SQL),
    (profiles.location_attribute_drift_job, profiles.LOCATION_ATTRIBUTE_DRIFT_SQL),
    (ingest.feed_quarantine_job, feed.FEED_QUARANTINE_SQL),
    (ingest.feed_unknown_fields_job, feed.FEED_UNKNOWN_FIELDS_SQL),
    (ingest.feed_lag_profile_job, ingest.FEED_LAG_PROFILE_SQL),
    (ingest.feed_run_ledger_job, ingest.FEED_RUN_LEDGER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_equals_statement(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
