"""Each job against its DuckDB reference SQL, on a scale folder and the odd tables."""

import pytest

from ridestats.plans import jobs, landing, loads, planning, stored, streams
from ridestats.plans import reference_sql as ref
from tests.compare import duckdb_rows, same_rows

CASES = {
    "timestamp_validity": (jobs.timestamp_validity, ref.TIMESTAMP_VALIDITY_SQL),
    "date_validity": (jobs.date_validity, ref.DATE_VALIDITY_SQL),
    "iso_day": (jobs.iso_day, ref.ISO_DAY_SQL),
    "numeric_text": (jobs.numeric_text, ref.NUMERIC_TEXT_SQL),
    "clean_trips": (jobs.clean_trips, ref.CLEAN_TRIPS_SQL),
    "clean_weather": (jobs.clean_weather, ref.CLEAN_WEATHER_SQL),
    "trip_day_key": (jobs.trip_day_key, ref.TRIP_DAY_KEY_SQL),
    "row_identity": (jobs.row_identity, ref.ROW_IDENTITY_SQL),
    "dedupe_trips": (jobs.dedupe_trips, ref.DEDUPE_TRIPS_SQL),
    "trip_quarantine": (jobs.trip_quarantine, ref.TRIP_QUARANTINE_SQL),
    "weather_quarantine": (jobs.weather_quarantine, ref.WEATHER_QUARANTINE_SQL),
    "prepare_trips": (jobs.prepare_trips, ref.PREPARE_TRIPS_SQL),
    "prepare_weather": (jobs.prepare_weather, ref.PREPARE_WEATHER_SQL),
    "trips_with_weather": (jobs.trips_with_weather, ref.TRIPS_WITH_WEATHER_SQL),
    "metric_columns": (jobs.metric_columns, ref.METRIC_COLUMNS_SQL),
    "daily_summary": (jobs.daily_summary, ref.DAILY_SUMMARY_SQL),
    "daily_duration": (jobs.daily_duration, ref.DAILY_DURATION_SQL),
    "daily_temperature": (jobs.daily_temperature, ref.DAILY_TEMPERATURE_SQL),
    "daily_rides": (jobs.daily_rides, ref.DAILY_RIDES_SQL),
    "mean_daily_rides": (jobs.mean_daily_rides, ref.MEAN_DAILY_RIDES_SQL),
    "trip_only_duration": (jobs.trip_only_duration, ref.TRIP_ONLY_DURATION_SQL),
    "station_weather_daily_summary": (jobs.station_weather_daily_summary, ref.STATION_WEATHER_DAILY_SUMMARY_SQL),
    "daily_summary_by_user_type": (jobs.daily_summary_by_user_type, ref.DAILY_SUMMARY_BY_USER_TYPE_SQL),
    "complete_days": (jobs.complete_days, ref.COMPLETE_DAYS_SQL),
    "scatter_points": (jobs.scatter_points, ref.SCATTER_POINTS_SQL),
    "monthly_summary": (jobs.monthly_summary, ref.MONTHLY_SUMMARY_SQL),
    "temperature_band_summary": (jobs.temperature_band_summary, ref.TEMPERATURE_BAND_SUMMARY_SQL),
    "duration_temperature_correlation": (
        jobs.duration_temperature_correlation,
        ref.DURATION_TEMPERATURE_CORRELATION_SQL,
    ),
    "duration_temperature_fit": (jobs.duration_temperature_fit, ref.DURATION_TEMPERATURE_FIT_SQL),
    "daily_rides_weather_fit": (jobs.daily_rides_weather_fit, ref.DAILY_RIDES_WEATHER_FIT_SQL),
    "join_audit": (jobs.join_audit, ref.JOIN_AUDIT_SQL),
    "emptiness": (jobs.emptiness, ref.EMPTINESS_SQL),
    "preview": (jobs.preview, ref.PREVIEW_SQL),
    "landing_audit": (jobs.landing_audit, ref.LANDING_AUDIT_SQL),
    "weather_day_conflicts": (jobs.weather_day_conflicts, ref.WEATHER_DAY_CONFLICTS_SQL),
    "unjoined_trip_days": (jobs.unjoined_trip_days, ref.UNJOINED_TRIP_DAYS_SQL),
    "unmatched_weather_days": (jobs.unmatched_weather_days, ref.UNMATCHED_WEATHER_DAYS_SQL),
    "weather_gaps": (jobs.weather_gaps, ref.WEATHER_GAPS_SQL),
    "late_trip_rows": (jobs.late_trip_rows, ref.LATE_TRIP_ROWS_SQL),
    "refresh_days": (jobs.refresh_days, ref.REFRESH_DAYS_SQL),
    "start_station_daily": (jobs.start_station_daily, ref.START_STATION_DAILY_SQL),
    "top_start_stations": (jobs.top_start_stations, ref.TOP_START_STATIONS_SQL),
    "hourly_rides": (jobs.hourly_rides, ref.HOURLY_RIDES_SQL),
    "duration_mismatch": (jobs.duration_mismatch, ref.DURATION_MISMATCH_SQL),
    "landing_names": (landing.landing_names, ref.LANDING_NAMES_SQL),
    "pending_inputs": (landing.pending_inputs, ref.PENDING_INPUTS_SQL),
    "csv_landing": (landing.csv_landing, ref.CSV_LANDING_SQL),
    "json_records": (landing.json_records, ref.JSON_RECORDS_SQL),
    "response_audit": (landing.response_audit, ref.RESPONSE_AUDIT_SQL),
    "observation_ingest": (landing.observation_ingest, ref.OBSERVATION_INGEST_SQL),
    "weather_upsert": (stored.weather_upsert, ref.WEATHER_UPSERT_SQL),
    "bike_relocations": (planning.bike_relocations, ref.BIKE_RELOCATIONS_SQL),
    "daily_refresh": (loads.daily_refresh, ref.DAILY_REFRESH_SQL),
    "monthly_loads": (loads.monthly_loads, ref.MONTHLY_LOADS_SQL),
    "weather_revisions": (loads.weather_revisions, ref.WEATHER_REVISIONS_SQL),
    "streaming_trip_ingest": (streams.streaming_trip_ingest, ref.PREPARE_TRIPS_SQL),
    "streaming_daily_summary": (streams.streaming_daily_summary, ref.DAILY_SUMMARY_SQL),
    "streaming_weather_upsert": (streams.streaming_weather_upsert, ref.WEATHER_UPSERT_SQL),
}

ORDERED = {
    "days_in_order": (jobs.days_in_order, ref.DAYS_IN_ORDER_SQL),
    "daily_report": (jobs.daily_report, ref.DAILY_REPORT_SQL),
    "daily_series": (jobs.daily_series, ref.DAILY_SERIES_SQL),
    "report_export": (stored.report_export, ref.REPORT_EXPORT_SQL),
}


def _check(spark, folder, job, sql, ordered=False):
    columns, expected = duckdb_rows(folder, sql)
    result = job(spark, folder)
    assert result.columns == columns
    ok, why = same_rows([tuple(r) for r in result.collect()], expected, ordered=ordered)
    assert ok, why


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    _check(spark, sf001, job, sql)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_matches_reference_sql_in_order(spark, sf001, name):
    job, sql = ORDERED[name]
    _check(spark, sf001, job, sql, ordered=True)


ODD_CASES = [
    "timestamp_validity",
    "prepare_trips",
    "prepare_weather",
    "trips_with_weather",
    "daily_summary",
    "landing_audit",
    "trip_quarantine",
    "weather_upsert",
    "json_records",
    "observation_ingest",
    "pending_inputs",
    "monthly_summary",
    "weather_revisions",
    "bike_relocations",
    "daily_summary_by_user_type",
    "hourly_rides",
    "duration_mismatch",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_reference_sql(spark, odd, name):
    job, sql = CASES[name]
    _check(spark, odd, job, sql)
