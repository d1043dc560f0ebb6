"""Test the physical plan properties that determine how jobs scale to large inputs."""

from unittest import mock

import pytest

from clientele.plans import log_reports, order_quality, segmentation, upkeep
from clientele.runtime import get_shared_folder
from tests.support import get_physical_plan, session_settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, awkward_dir):
    def explain_job(job) -> str:
        with session_settings(spark, NO_BROADCAST_CONF):
            return get_physical_plan(job(spark, awkward_dir))

    return explain_job


def test_orders_are_scanned_once_with_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(segmentation.member_rfm_metrics)
    (scan,) = (line for line in plan.splitlines() if "member_orders.parquet" in line)
    pushed_filters = scan.partition("PushedFilters")[2]
    assert "In(order_type" in pushed_filters and "In(status_id" in pushed_filters
    assert "LessThanOrEqual(order_date,2021-12-22)" in pushed_filters
    assert "consumer_id" not in scan and "loaded_at" not in scan


def test_orders_are_first_shuffled_by_member_and_order(plan_of):
    plan_above_scan = plan_of(segmentation.member_rfm_metrics).partition(
        "member_orders.parquet"
    )[0]
    first_shuffle = plan_above_scan.rpartition("Exchange ")[2].splitlines()[0]
    assert "member_id" in first_shuffle and "order_id" in first_shuffle


def test_audit_aggregates_before_join_without_materializing_orders(plan_of):
    plan = plan_of(order_quality.order_qualification_audit)
    plan_below_join = plan.partition("member_orders.parquet")[0].rpartition("Join")[2]
    assert "HashAggregate" in plan_below_join and "consumer_id" not in plan
    assert all(
        "order_id" not in line for line in plan.splitlines() if "ExistingRDD" in line
    )


def test_scoring_avoids_shuffles_joins_and_python_udfs(plan_of):
    plan = plan_of(segmentation.rfm_segments)
    assert not any(
        operator in plan for operator in ("Exchange", "Join", "Python", "from_json")
    )


@pytest.mark.parametrize(
    "job",
    [
        upkeep.pending_segment_changes,
        upkeep.state_log_reconciliation,
        log_reports.segment_state_as_of,
        log_reports.segment_daily_headcount,
        log_reports.segment_transition_matrix,
        log_reports.segment_dwell_times,
        log_reports.revenue_by_segment_at_order,
    ],
    ids=lambda job: job.__name__,
)
def test_job_deduplicates_before_shuffle_and_avoids_single_partition(plan_of, job):
    plan = plan_of(job)
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    for operator in ("SinglePartition", "Cartesian", "NestedLoop", "Python"):
        assert operator not in plan


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
