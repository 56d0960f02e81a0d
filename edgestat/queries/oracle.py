"""The cross-check SQL of each job that has one, by job name."""

from __future__ import annotations

from edgestat.queries import landed, traffic

ORACLE_SQL = {
    "b2b_in_flight_at": landed.IN_FLIGHT_AT_SQL,
    "b2b_overlapping_window": landed.OVERLAPPING_WINDOW_SQL,
    "b2b_endpoint_within": landed.ENDPOINT_WITHIN_SQL,
    "requests_per_second": landed.REQUESTS_PER_SECOND_SQL,
    "b2b_rate_outliers": landed.RATE_OUTLIERS_SQL,
    "landed_b2b_hours": landed.LANDED_HOURS_SQL,
    "landed_b2b_duplicates": landed.LANDED_DUPLICATES_SQL,
    "b2b_snapshot_report": landed.SNAPSHOT_REPORT_SQL,
    "b2b_minute_report": landed.MINUTE_REPORT_SQL,
    "ott_snapshot_report": landed.OTT_SNAPSHOT_REPORT_SQL,
    "kpi_store_hourly_rollup": traffic.KPI_STORE_HOURLY_ROLLUP_SQL,
    "ott_status_mix_hourly": traffic.STATUS_MIX_HOURLY_SQL,
    "ott_concurrency_timeline": traffic.CONCURRENCY_TIMELINE_SQL,
    "dimension_key_conflicts": traffic.DIMENSION_KEY_CONFLICTS_SQL,
    "b2b_unmatched_dimensions": traffic.UNMATCHED_DIMENSIONS_SQL,
}
