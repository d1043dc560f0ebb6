"""Compare every job that has a SQL equivalent against its reference query, run in DuckDB."""

import pytest

from clientele.plans import (
    churn_data,
    churn_data_sql,
    churn_reliability,
    churn_reliability_sql,
    churn_selection,
    churn_selection_sql,
    corrections,
    corrections_sql,
    exports,
    exports_sql,
    log_reports,
    log_reports_sql,
    marketing,
    marketing_sql,
    nightly,
    nightly_sql,
    order_quality,
    order_quality_sql,
    repeat_purchases,
    repeat_purchases_sql,
    segment_reports,
    segment_reports_sql,
    segmentation,
    segmentation_sql,
    upkeep,
    upkeep_sql,
)
from clientele.streaming import orders, outbox, snapshots, streams_sql
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    segmentation.rfm_segments: segmentation_sql.RFM_SEGMENTS,
    segmentation.member_rfm_metrics: segmentation_sql.MEMBER_RFM_METRICS,
    segmentation.rfm_quintile_cuts: segmentation_sql.RFM_QUINTILE_CUTS,
    segmentation.rfm_scores_from_csv: segmentation_sql.RFM_SCORES_FROM_CSV,
    segmentation.single_status_member_metrics: segmentation_sql.SINGLE_STATUS_MEMBER_METRICS,
    segmentation.consumer_segmentation_run: segmentation_sql.CONSUMER_SEGMENTS,
    segment_reports.segment_value_summary: segment_reports_sql.SEGMENT_VALUE_SUMMARY,
    segment_reports.segment_rule_coverage: segment_reports_sql.SEGMENT_RULE_COVERAGE,
    segment_reports.non_purchaser_audience: segment_reports_sql.NON_PURCHASER_AUDIENCE,
    segment_reports.segment_purchase_backtest: segment_reports_sql.SEGMENT_PURCHASE_BACKTEST,
    segment_reports.churn_rate_by_segment: segment_reports_sql.CHURN_RATE_BY_SEGMENT,
    order_quality.daily_order_volume: order_quality_sql.DAILY_ORDER_VOLUME,
    order_quality.order_qualification_audit: order_quality_sql.ORDER_QUALIFICATION_AUDIT,
    order_quality.repeated_order_impact: order_quality_sql.REPEATED_ORDER_IMPACT,
    order_quality.late_order_restatement: order_quality_sql.LATE_ORDER_RESTATEMENT,
    exports.snapshot_publish: exports_sql.PUBLISHED_STATE_CENSUS,
    exports.snapshot_jsonl_export: exports_sql.EXPORTED_SNAPSHOT,
    exports.member_metrics_paged_export: exports_sql.MEMBER_METRIC_PAGES,
    nightly.daily_segmentation_run: nightly_sql.STATE_AFTER_NIGHTLY_RUN,
    nightly.segment_backfill: nightly_sql.BACKFILLED_SNAPSHOTS,
    upkeep.segment_history_refresh: upkeep_sql.REFRESHED_STATE,
    upkeep.segment_history_replay: upkeep_sql.REPLAYED_LOG,
    upkeep.segment_state_compaction: upkeep_sql.COMPACTED_STATE,
    upkeep.pending_segment_changes: upkeep_sql.PENDING_SEGMENT_CHANGES,
    upkeep.segment_previous_state: upkeep_sql.PREVIOUS_STATE,
    upkeep.state_log_reconciliation: upkeep_sql.STATE_LOG_DISAGREEMENTS,
    upkeep.member_metrics_upsert: upkeep_sql.MERGED_MEMBER_METRICS,
    corrections.segment_load_rollback: corrections_sql.ROLLBACK_DIFFERENCES,
    corrections.member_erasure_run: corrections_sql.ERASURE_COUNTS,
    log_reports.segment_periods: log_reports_sql.SEGMENT_PERIODS,
    log_reports.segment_state_as_of: log_reports_sql.SEGMENT_STATE_AS_OF,
    log_reports.segment_daily_headcount: log_reports_sql.SEGMENT_DAILY_HEADCOUNT,
    log_reports.segment_transition_matrix: log_reports_sql.SEGMENT_TRANSITION_MATRIX,
    log_reports.segment_dwell_times: log_reports_sql.SEGMENT_DWELL_TIMES,
    log_reports.segment_mix_forecast: log_reports_sql.SEGMENT_MIX_FORECAST,
    log_reports.revenue_by_segment_at_order: log_reports_sql.REVENUE_BY_SEGMENT_AT_ORDER,
    marketing.segment_daily_delta: marketing_sql.SEGMENT_DAILY_DELTA,
    marketing.marketing_sync_outbox: marketing_sql.OUTBOX_BATCHES,
    marketing.marketing_sync_delivery: marketing_sql.OUTAGE_DRILL_RECEIPTS,
    marketing.marketing_sync_catch_up: marketing_sql.CATCH_UP_MESSAGES,
    orders.order_metrics_stream: streams_sql.ORDER_METRICS,
    orders.live_segments_stream: streams_sql.LIVE_SEGMENTS,
    orders.order_ledger_run: streams_sql.ORDER_LEDGER,
    snapshots.segment_change_stream: streams_sql.SEGMENT_CHANGES,
    outbox.marketing_sync_stream: streams_sql.OUTBOX_MESSAGES,
    churn_data.churn_preview: churn_data_sql.PREVIEW,
    churn_data.churn_column_profile: churn_data_sql.COLUMN_PROFILE,
    churn_data.churn_categorical_levels: churn_data_sql.CATEGORICAL_LEVELS,
    churn_data.churn_duplicate_report: churn_data_sql.DUPLICATE_GROUPS,
    churn_data.churn_merge_synonyms: churn_data_sql.MERGED_CUSTOMERS,
    churn_data.churn_holdout_split: churn_data_sql.HOLDOUT_SPLIT,
    churn_data.churn_holdout_overlap: churn_data_sql.HOLDOUT_OVERLAP,
    churn_data.churn_one_hot_levels: churn_data_sql.ONE_HOT_LEVELS,
    churn_data.churn_numeric_scaling: churn_data_sql.NUMERIC_SCALING,
    churn_data.churn_feature_matrix: churn_data_sql.FEATURE_MATRIX,
    churn_selection.churn_outlier_removal: churn_selection_sql.OUTLIER_SCREENING,
    churn_reliability.churn_feature_drift: churn_reliability_sql.FEATURE_DRIFT,
    marketing.marketing_sync_catch_up_delivery: marketing_sql.CATCH_UP_DRILL_RECEIPTS,
    repeat_purchases.purchase_cohort_retention: repeat_purchases_sql.COHORT_RETENTION,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_edge_case_data(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    assert assert_matches_sql(result_df, SQL_BY_JOB[job], awkward_dir) > 0
