"""Each library query equals its reference SQL (DuckDB) on the stored tables."""

from __future__ import annotations

import os

import pytest

from prepflow.plans import associations, body_reports, current, etl, export_reports, feed_reports, history_reports, outages, run_trace, snapshots, takedown, versions
from tests.reference import compare

CASES = {
    "duration_minutes": (export_reports.duration_minutes_table, export_reports.DURATION_MINUTES_REFERENCE_SQL),
    "duration_minutes_wrapped": (
        export_reports.duration_minutes_wrapped_table,
        export_reports.DURATION_MINUTES_WRAPPED_REFERENCE_SQL,
    ),
    "total_minutes": (export_reports.export_total_minutes, export_reports.TOTAL_MINUTES_REFERENCE_SQL),
    "normalize_durations": (export_reports.export_normalize_durations, export_reports.NORMALIZE_DURATIONS_REFERENCE_SQL),
    "difficulty": (export_reports.export_difficulty, export_reports.DIFFICULTY_REFERENCE_SQL),
    "execution_date": (export_reports.export_execution_date, export_reports.EXECUTION_DATE_REFERENCE_SQL),
    "ingredient_filter": (export_reports.export_ingredient_filter, export_reports.INGREDIENT_FILTER_REFERENCE_SQL),
    "transform_stage": (export_reports.export_transform_stage, export_reports.TRANSFORM_STAGE_REFERENCE_SQL),
    "search_term_match_counts": (
        export_reports.search_term_match_counts,
        export_reports.SEARCH_TERM_MATCH_COUNTS_REFERENCE_SQL,
    ),
    "ingredient_line_counts": (export_reports.ingredient_line_counts, export_reports.INGREDIENT_LINE_COUNTS_REFERENCE_SQL),
    "invalid_duration_quarantine": (
        export_reports.invalid_duration_quarantine,
        export_reports.INVALID_DURATION_QUARANTINE_REFERENCE_SQL,
    ),
    "duration_format_profile": (export_reports.duration_format_profile, export_reports.DURATION_FORMAT_PROFILE_REFERENCE_SQL),
    "duration_sql_function": (export_reports.duration_sql_function, export_reports.DURATION_SQL_FUNCTION_REFERENCE_SQL),
    "difficulty_summary": (feed_reports.difficulty_summary, feed_reports.DIFFICULTY_SUMMARY_REFERENCE_SQL),
    "difficulty_summary_wrapped": (
        feed_reports.difficulty_summary_wrapped,
        feed_reports.DIFFICULTY_SUMMARY_WRAPPED_REFERENCE_SQL,
    ),
    "keyword_difficulty_summary": (
        feed_reports.keyword_difficulty_summary,
        feed_reports.KEYWORD_DIFFICULTY_SUMMARY_REFERENCE_SQL,
    ),
    "publish_year_difficulty": (feed_reports.publish_year_difficulty, feed_reports.PUBLISH_YEAR_DIFFICULTY_REFERENCE_SQL),
    "difficulty_mix_by_source": (feed_reports.difficulty_mix_by_source, feed_reports.DIFFICULTY_MIX_BY_SOURCE_REFERENCE_SQL),
    "malformed_line_report": (feed_reports.malformed_line_report, feed_reports.MALFORMED_LINE_REPORT_REFERENCE_SQL),
    "duplicate_line_report": (feed_reports.duplicate_line_report, feed_reports.DUPLICATE_LINE_REPORT_REFERENCE_SQL),
    "feed_source_health": (feed_reports.feed_source_health, feed_reports.FEED_SOURCE_HEALTH_REFERENCE_SQL),
    "feed_freshness_by_source": (feed_reports.feed_freshness_by_source, feed_reports.FEED_FRESHNESS_BY_SOURCE_REFERENCE_SQL),
    "schema_drift_report": (feed_reports.schema_drift_report, feed_reports.SCHEMA_DRIFT_REPORT_REFERENCE_SQL),
    "recipe_refetch_changes": (feed_reports.recipe_refetch_changes, feed_reports.RECIPE_REFETCH_CHANGES_REFERENCE_SQL),
    "slowest_recipes_top_k": (feed_reports.slowest_recipes_top_k, feed_reports.SLOWEST_RECIPES_TOP_K_REFERENCE_SQL),
    "export_feed_overlap": (feed_reports.export_feed_overlap, feed_reports.EXPORT_FEED_OVERLAP_REFERENCE_SQL),
    "history_distinct_rows": (history_reports.history_distinct_rows, history_reports.HISTORY_DISTINCT_ROWS_REFERENCE_SQL),
    "history_latest_per_url": (history_reports.history_latest_per_url, history_reports.HISTORY_LATEST_PER_URL_REFERENCE_SQL),
    "history_difficulty_by_run_date": (
        history_reports.history_difficulty_by_run_date,
        history_reports.HISTORY_DIFFICULTY_BY_RUN_DATE_REFERENCE_SQL,
    ),
    "history_run_diff": (history_reports.history_run_diff, history_reports.HISTORY_RUN_DIFF_REFERENCE_SQL),
    "archive_replay_etl": (etl.archive_replay_etl, etl.ARCHIVE_REPLAY_ETL_REFERENCE_SQL),
    "json_scan_quarantine": (etl.json_scan_quarantine, etl.JSON_SCAN_QUARANTINE_REFERENCE_SQL),
    "backfill_runs_by_fetch_date": (etl.backfill_runs_by_fetch_date, etl.BACKFILL_RUNS_BY_FETCH_DATE_REFERENCE_SQL),
    "withdrawn_feed_takedown": (takedown.withdrawn_feed_takedown, takedown.WITHDRAWN_FEED_TAKEDOWN_REFERENCE_SQL),
    "feed_shrink_alert": (body_reports.feed_shrink_alert, body_reports.FEED_SHRINK_ALERT_REFERENCE_SQL),
    "feed_snapshot_sync": (snapshots.feed_snapshot_sync, snapshots.FEED_SNAPSHOT_SYNC_REFERENCE_SQL),
    "similar_recipes_across_feeds": (
        body_reports.similar_recipes_across_feeds,
        body_reports.SIMILAR_RECIPES_ACROSS_FEEDS_REFERENCE_SQL,
    ),
    "ingredient_associations": (associations.ingredient_associations, associations.INGREDIENT_ASSOCIATIONS_REFERENCE_SQL),
    "feed_outage_periods": (outages.feed_outage_periods, outages.FEED_OUTAGE_PERIODS_REFERENCE_SQL),
    "recipe_version_at_run": (run_trace.recipe_version_at_run, run_trace.RECIPE_VERSION_AT_RUN_REFERENCE_SQL),
    "current_recipes_scd2": (versions.current_recipes_scd2, versions.CURRENT_RECIPES_SCD2_REFERENCE_SQL),
    "current_recipes_upsert": (current.current_recipes_upsert, current.CURRENT_RECIPES_UPSERT_REFERENCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, data_root, folder, name):
    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{folder} not present")
    fn, sql = CASES[name]
    ok, message = compare(fn(spark, sf_dir), sf_dir, sql)
    assert ok, message
