"""Every registered job builds a plan with the documented output columns and types."""

import pytest

from transitlens.plans import jobs

EXPECTED_COLUMNS = {
    'activity_effect': [('high_mean', 'double'), ('quiet_mean', 'double'), ('ratio', 'double'), ('r', 'double')],
    'available_years': [('year', 'int')],
    'best_worst_year': [('kind', 'string'), ('year', 'int'), ('reliability_score', 'double')],
    'calendar_dimension': [('date', 'date'), ('is_holiday', 'boolean'), ('holiday_name', 'string'), ('is_weekend', 'boolean'), ('event_name', 'string'), ('is_major_event', 'boolean'), ('activity_index', 'int'), ('is_home_game', 'boolean'), ('opponent', 'string'), ('game_type', 'string')],
    'calendar_lifts': [('flag', 'string'), ('flag_days', 'bigint'), ('baseline_days', 'bigint'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('lift', 'double')],
    'calendar_lookup': [('date', 'date'), ('is_holiday', 'boolean'), ('is_weekend', 'boolean'), ('is_major_event', 'boolean'), ('is_home_game', 'boolean'), ('holiday_name', 'string'), ('event_name', 'string'), ('opponent', 'string')],
    'cause_breakdown': [('cause', 'string'), ('incident_count', 'bigint')],
    'cause_counts_by_year': [('year', 'int'), ('cause', 'string'), ('incident_count', 'bigint')],
    'cause_daily_counts': [('date', 'date'), ('cause', 'string'), ('incident_count', 'bigint')],
    'cause_profile_by_line': [('line_name', 'string'), ('incidents', 'bigint'), ('cause_incidents', 'bigint'), ('share', 'double'), ('network_share', 'double')],
    'cause_share_by_flag': [('flag', 'string'), ('arm', 'string'), ('cause', 'string'), ('incident_count', 'bigint'), ('share', 'double')],
    'cause_share_by_year': [('year', 'int'), ('cause', 'string'), ('incident_count', 'bigint'), ('share', 'double')],
    'cause_share_change': [('cause', 'string'), ('share_a', 'double'), ('share_b', 'double'), ('delta', 'double')],
    'cause_trend': [('cause', 'string'), ('first_year', 'int'), ('last_year', 'int'), ('count_first', 'bigint'), ('count_last', 'bigint'), ('share_first', 'double'), ('share_last', 'double'), ('count_direction', 'string'), ('share_direction', 'string')],
    'cause_weather_lift': [('cause', 'string'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('lift', 'double')],
    'cause_weather_matrix': [('cause', 'string'), ('flag', 'string'), ('weather_label', 'string'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('lift', 'double')],
    'clean_incidents': [('incident_id', 'string'), ('date', 'date'), ('hour', 'int'), ('dow', 'int'), ('is_weekday', 'boolean'), ('line_id', 'int'), ('line_name', 'string'), ('line_raw', 'string'), ('is_multi_line', 'boolean'), ('duration_min', 'double'), ('cause_primary', 'string'), ('symptom', 'string'), ('duration_text', 'string')],
    'clean_weather': [('date', 'date'), ('max_temp_c', 'double'), ('min_temp_c', 'double'), ('total_precip_mm', 'double'), ('total_snow_cm', 'double'), ('snow_on_ground_cm', 'double'), ('snow_day_flag', 'boolean'), ('heavy_rain_flag', 'boolean'), ('cold_snap_flag', 'boolean'), ('freeze_thaw_flag', 'boolean')],
    'complaint_incident_correlation': [('pairs', 'bigint'), ('r', 'double')],
    'daily_facts': [('date', 'date'), ('incident_count', 'bigint'), ('total_disruption_min', 'double')],
    'daily_facts_stream': [('date', 'date'), ('incident_count', 'bigint'), ('total_disruption_min', 'double')],
    'daily_with_calendar': [('date', 'date'), ('incident_count', 'bigint'), ('total_disruption_min', 'double'), ('is_holiday', 'boolean'), ('holiday_name', 'string'), ('is_weekend', 'boolean'), ('event_name', 'string'), ('is_major_event', 'boolean'), ('activity_index', 'int'), ('is_home_game', 'boolean'), ('opponent', 'string'), ('game_type', 'string')],
    'daily_with_requests': [('date', 'date'), ('incident_count', 'bigint'), ('total_disruption_min', 'double'), ('complaint_count', 'bigint'), ('total_311_count', 'bigint'), ('information_count', 'bigint')],
    'dataset_snapshot': [('incident_rows', 'bigint'), ('multi_line_share', 'double'), ('first_date', 'date'), ('last_date', 'date')],
    'duration_by_cause': [('segment', 'string'), ('cause', 'string'), ('median_min', 'double'), ('mean_min', 'double'), ('row_count', 'bigint'), ('snow_minus_all', 'double')],
    'duration_profile': [('segment', 'string'), ('median_min', 'double'), ('mean_min', 'double'), ('row_count', 'bigint'), ('is_longest', 'boolean')],
    'duration_weather_lift': [('scope', 'string'), ('flag', 'string'), ('median_min_flag', 'double'), ('median_min_baseline', 'double'), ('mean_min_flag', 'double'), ('mean_min_baseline', 'double'), ('median_lift', 'double')],
    'era_means': [('era', 'string'), ('first_year', 'int'), ('last_year', 'int'), ('day_count', 'bigint'), ('mean_incidents_per_day', 'double')],
    'event_days': [('date', 'date'), ('event_name', 'string')],
    'extract_home_games': [('date', 'date'), ('opponent', 'string'), ('game_type', 'string'), ('season_id', 'string')],
    'filter_incidents': [('incident_id', 'string'), ('date', 'date'), ('line_name', 'string'), ('cause_primary', 'string'), ('duration_min', 'double')],
    'flat_forecast': [('date', 'date'), ('forecast_incident_count', 'double'), ('method', 'string')],
    'flatten_weather_pages': [('date', 'date'), ('max_temp_c', 'double'), ('min_temp_c', 'double'), ('total_precip_mm', 'double'), ('total_snow_cm', 'double'), ('snow_on_ground_cm', 'double')],
    'game_lift_by_line': [('line_name', 'string'), ('context', 'string'), ('lift', 'double'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('ci_low', 'double'), ('ci_high', 'double'), ('p_value', 'double'), ('n_flag', 'bigint'), ('n_baseline', 'bigint')],
    'game_type_counts': [('game_type', 'string'), ('game_count', 'bigint')],
    'hourly_profile': [('is_weekday', 'boolean'), ('hour', 'int'), ('incident_count', 'bigint'), ('peak_hour', 'int')],
    'hypothesis_suite': [('hypothesis_id', 'string'), ('title', 'string'), ('metric', 'string'), ('value', 'double')],
    'incident_sample': [('incident_id', 'string'), ('date', 'date'), ('line_name', 'string'), ('cause_primary', 'string'), ('duration_min', 'double'), ('is_holiday', 'boolean'), ('is_major_event', 'boolean'), ('any_weather_flag', 'boolean')],
    'incidents_with_context': [('incident_id', 'string'), ('date', 'date'), ('line_name', 'string'), ('cause_primary', 'string'), ('duration_min', 'double'), ('snow_or_prev_flag', 'boolean'), ('any_weather_flag', 'boolean'), ('total_snow_cm', 'double'), ('max_temp_c', 'double'), ('is_holiday', 'boolean'), ('is_major_event', 'boolean'), ('is_home_game', 'boolean'), ('event_name', 'string')],
    'lagged_lifts': [('lag', 'int'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('lift', 'double')],
    'layered_refresh': [('date', 'date'), ('incident_count', 'bigint'), ('total_disruption_min', 'double'), ('max_temp_c', 'double'), ('min_temp_c', 'double'), ('total_precip_mm', 'double'), ('total_snow_cm', 'double'), ('snow_on_ground_cm', 'double'), ('snow_day_flag', 'boolean'), ('heavy_rain_flag', 'boolean'), ('cold_snap_flag', 'boolean'), ('freeze_thaw_flag', 'boolean')],
    'lift_test': [('lift', 'double'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('ci_low', 'double'), ('ci_high', 'double'), ('p_value', 'double'), ('n_flag', 'bigint'), ('n_baseline', 'bigint')],
    'line_concentration': [('line_name', 'string'), ('incident_count', 'bigint'), ('disruption_min', 'double'), ('incident_share', 'double'), ('is_top_incidents', 'boolean'), ('is_top_minutes', 'boolean')],
    'line_daily_facts': [('date', 'date'), ('line_id', 'int'), ('line_name', 'string'), ('incident_count', 'bigint'), ('disruption_min', 'double')],
    'month_of_year_counts': [('month', 'int'), ('month_label', 'string'), ('incident_count', 'bigint'), ('summer_count', 'bigint')],
    'month_of_year_means': [('month', 'int'), ('mean_incidents_per_day', 'double'), ('is_peak', 'boolean'), ('is_trough', 'boolean'), ('mean_of_monthly_means', 'double')],
    'monthly_totals': [('month', 'string'), ('incident_count', 'bigint')],
    'per_event_lift': [('event_name', 'string'), ('event_days', 'bigint'), ('mean_incidents_per_day', 'double'), ('baseline_mean_per_day', 'double'), ('lift', 'double')],
    'qualifying_days': [('date', 'date')],
    'quality_gate': [('check', 'string'), ('passed', 'boolean'), ('observed', 'double')],
    'recent_days': [('date', 'date'), ('incident_count', 'bigint'), ('total_disruption_min', 'double')],
    'reliability_by_year': [('year', 'int'), ('reliability_score', 'double'), ('day_count', 'bigint'), ('is_complete_year', 'boolean')],
    'reliability_daily': [('date', 'date'), ('month', 'int'), ('incident_count', 'bigint'), ('baseline_incidents', 'double'), ('total_disruption_min', 'double'), ('baseline_disruption_min', 'double'), ('reliability_score', 'double')],
    'reliability_index': [('score', 'double'), ('baseline_incidents', 'double'), ('baseline_disruption_min', 'double')],
    'request_daily_counts': [('date', 'date'), ('complaint_count', 'bigint'), ('total_count', 'bigint'), ('information_count', 'bigint')],
    'request_daily_counts_range': [('date', 'date'), ('complaint_count', 'bigint'), ('total_count', 'bigint'), ('information_count', 'bigint')],
    'request_daily_counts_stream': [('date', 'date'), ('complaint_count', 'bigint'), ('total_count', 'bigint'), ('information_count', 'bigint')],
    'request_totals': [('month', 'string'), ('incident_total', 'bigint'), ('complaint_total', 'bigint'), ('days', 'bigint'), ('complaint_mean_per_day', 'double')],
    'request_yearly_summary': [('year', 'int'), ('mean_daily_complaints', 'double'), ('mean_daily_incidents', 'double'), ('complaint_to_incident_ratio', 'double')],
    'rolling_mean_daily': [('date', 'date'), ('incident_count', 'bigint'), ('rolling_mean', 'double')],
    'rush_hour_share': [('weekday_incidents', 'bigint'), ('am_rush_share', 'double'), ('pm_rush_share', 'double'), ('peak_hour', 'int')],
    'season_ratio': [('flag_mean', 'double'), ('baseline_mean', 'double'), ('flag_days', 'bigint'), ('baseline_days', 'bigint'), ('lift', 'double')],
    'significance_ranking': [('comparison_id', 'string'), ('p_value', 'double'), ('lift', 'double'), ('significant_95', 'boolean'), ('rank', 'int')],
    'significance_table': [('comparison_id', 'string'), ('label', 'string'), ('lift', 'double'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('ci_low', 'double'), ('ci_high', 'double'), ('p_value', 'double'), ('n_flag', 'bigint'), ('n_baseline', 'bigint')],
    'slice_summary': [('incidents', 'bigint'), ('days_with_incidents', 'bigint'), ('qualifying_days', 'bigint'), ('mean_per_active_day', 'double'), ('mean_per_qualifying_day', 'double')],
    'snow_carryover_lift': [('flag_mean', 'double'), ('baseline_mean', 'double'), ('flag_days', 'bigint'), ('baseline_days', 'bigint'), ('lift', 'double')],
    'snow_lift_by_line': [('line_name', 'string'), ('context', 'string'), ('lift', 'double'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('ci_low', 'double'), ('ci_high', 'double'), ('p_value', 'double'), ('n_flag', 'bigint'), ('n_baseline', 'bigint')],
    'strongest_weather_hypothesis': [('kind', 'string'), ('subject', 'string'), ('value', 'double')],
    'survey_change': [('first_year', 'int'), ('first_value', 'double'), ('last_year', 'int'), ('last_value', 'double'), ('change', 'int'), ('direction', 'string')],
    'survey_reliability_correlation': [('pairs', 'bigint'), ('r', 'double')],
    'survey_vs_reliability': [('year', 'int'), ('experience_pct', 'double'), ('metric', 'string'), ('reliability_score', 'double'), ('day_count', 'bigint'), ('is_complete_year', 'boolean')],
    'top_cause_by_weather': [('flag', 'string'), ('kind', 'string'), ('cause', 'string'), ('lift', 'double')],
    'top_causes': [('scope', 'string'), ('rank', 'int'), ('cause', 'string'), ('incident_count', 'bigint'), ('share', 'double')],
    'calendar_day_lift': [('flag', 'string'), ('flag_days', 'bigint'), ('baseline_days', 'bigint'), ('zero_days', 'bigint'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('lift', 'double')],
    'cause_lift_by_line': [('line_id', 'int'), ('line_name', 'string'), ('cause', 'string'), ('context', 'string'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('flag_days', 'bigint'), ('baseline_days', 'bigint'), ('lift', 'double')],
    'duration_by_line_day': [('date', 'date'), ('line_id', 'int'), ('line_name', 'string'), ('incident_count', 'bigint'), ('median_min', 'double'), ('mean_min', 'double'), ('timed_count', 'bigint')],
    'line_calendar_day_lift': [('line_id', 'int'), ('line_name', 'string'), ('flag', 'string'), ('flag_days', 'bigint'), ('baseline_days', 'bigint'), ('zero_days', 'bigint'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('lift', 'double')],
    'trimmed_daily': [('date', 'date'), ('incident_count', 'bigint'), ('total_disruption_min', 'double')],
    'weather_lifts': [('flag', 'string'), ('flag_mean', 'double'), ('baseline_mean', 'double'), ('flag_days', 'bigint'), ('baseline_days', 'bigint'), ('lift', 'double')],
    'weather_lookup': [('date', 'date'), ('snow_day_flag', 'boolean'), ('heavy_rain_flag', 'boolean'), ('cold_snap_flag', 'boolean'), ('freeze_thaw_flag', 'boolean'), ('snow_or_prev_flag', 'boolean'), ('any_weather_flag', 'boolean'), ('max_temp_c', 'double'), ('min_temp_c', 'double'), ('total_precip_mm', 'double'), ('total_snow_cm', 'double')],
    'weekday_ratio': [('flag_mean', 'double'), ('baseline_mean', 'double'), ('flag_days', 'bigint'), ('baseline_days', 'bigint'), ('lift', 'double')],
    'well_covered_years': [('year', 'int'), ('incident_rows', 'bigint')],
    'yearly_rollup': [('year', 'int'), ('total_incidents', 'bigint'), ('mean_incidents_per_day', 'double'), ('day_count', 'bigint')],
    'clean_requests': [('id_unique', 'string'), ('created_at', 'timestamp_ntz'), ('last_action_at', 'timestamp_ntz'), ('nature', 'string'), ('is_complaint', 'boolean'), ('acti_nom', 'string'), ('arrondissement', 'string'), ('provenance_originale', 'string'), ('latitude', 'double'), ('longitude', 'double'), ('source_extract', 'string')],
    'complaint_activity_link': [('acti_nom', 'string'), ('complaint_count', 'bigint'), ('pairs', 'bigint'), ('r', 'double')],
    'conditions_forecast': [('date', 'date'), ('incident_count', 'bigint'), ('flat_count', 'double'), ('forecast_count', 'double')],
    'incident_row_audit': [('outcome', 'string'), ('row_count', 'bigint')],
    'recurring_faults': [('asset_type', 'string'), ('asset_id', 'string'), ('fault_days', 'bigint'), ('repeat_days', 'bigint'), ('median_gap_days', 'double'), ('last_fault_date', 'date')],
    'slice_facts': [('date', 'date'), ('line_name', 'string'), ('cause', 'string'), ('incident_count', 'bigint'), ('disruption_min', 'double'), ('timed_count', 'bigint'), ('snow_or_prev_flag', 'boolean'), ('heavy_rain_flag', 'boolean'), ('cold_snap_flag', 'boolean'), ('freeze_thaw_flag', 'boolean'), ('any_weather_flag', 'boolean'), ('is_holiday', 'boolean'), ('is_weekend', 'boolean'), ('is_major_event', 'boolean'), ('is_home_game', 'boolean'), ('event_name', 'string')],
}

# Jobs that write or stream as part of their work are run in their own tests.
RUN_IN_OWN_TESTS = {"daily_facts_stream", "request_daily_counts_stream", "layered_refresh"}


@pytest.mark.parametrize("name", sorted(set(EXPECTED_COLUMNS) - RUN_IN_OWN_TESTS))
def test_job_schema(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == [(c, t) for c, t in EXPECTED_COLUMNS[name]]
