"""Test reports against hand-calculated results for a small synthetic dataset."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from clientele.plans import (
    churn_data,
    log_reports,
    marketing,
    order_quality,
    repeat_purchases,
    segment_reports,
    segmentation,
    upkeep,
)
from clientele.sources.publishing import last_report
from clientele.sources.tables import Table
from tests.support import add_file, assert_same_rows, collect_sorted_rows

OLD_SIGNUP_DATE = date(2020, 1, 1)
# Customer IDs that the holdout split assigns to the training and test sets.
TRAINED, TESTED = (1, 2, 3), (8, 19, 26)


def make_date(day: str) -> date:
    return date.fromisoformat(f"2021-{day}")


def make_order(
    order_id,
    member_id,
    amount,
    day="12-22",
    loaded=None,
    consumer=None,
    kind=0,
    status=15,
):
    decimal_amount = amount and Decimal(amount)
    loaded_at = datetime.fromisoformat(f"2021-{loaded or day}")
    return (
        order_id,
        member_id,
        consumer,
        kind,
        status,
        decimal_amount,
        f"2021-{day}",
        loaded_at,
    )


def entries(member_id: str, *rows: tuple) -> list[tuple]:
    return [
        (member_id, category, score, f"2021-{day}") for day, category, score in rows
    ]


def make_customer(customer_id, churn, device, tenure):
    return (
        customer_id,
        churn,
        device,
        "CC",
        "F",
        "Books",
        "Single",
        tenure,
        *[1.0] * 7,
        1,
        0,
    )


TABLES = {
    "members": [
        ("ann", "1", 0, OLD_SIGNUP_DATE, TRAINED[0]),
        ("bob", "consumer", 0, OLD_SIGNUP_DATE, TRAINED[1]),
        ("cy", "consumer", 0, OLD_SIGNUP_DATE, TRAINED[0]),
        ("idle", "consumer", 0, make_date("11-23"), None),
        ("trader", "retailer", 1, OLD_SIGNUP_DATE, TRAINED[2]),
        ("flagged", "consumer", None, OLD_SIGNUP_DATE, 999),
        ("house", None, 0, OLD_SIGNUP_DATE, None),
        ("future", "consumer", 0, make_date("12-25"), None),
    ],
    "blocked_members": [("house",)],
    "member_orders": [
        make_order(1, "ann", 100, "09-01", consumer="x"),
        make_order(2, "ann", 50, "12-20", consumer="x"),
        make_order(2, "ann", 70, "12-20", loaded="12-21", consumer="x"),
        make_order(3, "ann", None, "12-21"),
        make_order(4, "bob", 30, "09-10"),
        make_order(5, "bob", 10, "12-12", loaded="12-24"),
        make_order(6, "cy", 20, "11-22", status=11),
        make_order(7, "ann", 1, "02-30", loaded="03-01"),
        make_order(8, "ann", 2, "12-23"),
        make_order(9, "bob", 3, kind=1),
        make_order(10, "cy", 4, status=13),
        make_order(11, "stranger", 5),
        make_order(12, None, 6),
        make_order(13, "house", 7),
        make_order(14, "trader", 8),
        make_order(15, "flagged", 9),
        make_order(16, "future", 11),
    ],
    "segment_log": [
        *entries(
            "ann", ("01-01", "B", "222"), ("01-01", "A", "111"), ("02-30", "C", "555")
        ),
        *entries(
            "ann", ("03-01", "A", "112"), ("09-01", "B", None), ("12-10", "A", "111")
        ),
        *entries("ann", ("12-15", None, "111")),
        *entries(
            "bob", ("08-22", "A", "211"), ("09-11", "C", "555"), ("09-20", "C", "554")
        ),
        *entries(
            "bob", ("12-05", "B", "222"), ("12-05", "B", "222"), ("12-12", "C", "555")
        ),
    ],
    "segment_snapshots": [
        *entries(
            "ann", ("12-18", "A", "111"), ("12-21", "C", "333"), ("12-21", "B", "222")
        ),
        *entries("bob", ("12-19", "B", "222"), ("12-21", "B", "223")),
        *entries("cy", ("12-17", None, None)),
        *entries("dee", ("12-20", "A", "111"), ("12-21", None, "111")),
    ],
    "churn_customers": [
        make_customer(TRAINED[0], 1, "Mobile Phone", 0.0),
        make_customer(TRAINED[1], 0, None, float("nan")),
        make_customer(TRAINED[2], None, "Tablet", None),
        make_customer(TESTED[0], 1, "Mobile", -0.0),
        make_customer(TESTED[1], 1, "Mobile", 5.0),
        make_customer(TESTED[2], 1, "Mobile", 5.0),
    ],
}

EXPECTED = {
    log_reports.segment_periods: [
        ("ann", 1, "A", "111", make_date("01-01"), make_date("09-01")),
        ("ann", 2, "B", None, make_date("09-01"), make_date("12-10")),
        ("ann", 3, "A", "111", make_date("12-10"), None),
        ("bob", 1, "A", "211", make_date("08-22"), make_date("09-11")),
        ("bob", 2, "C", "555", make_date("09-11"), make_date("12-05")),
        ("bob", 3, "B", "222", make_date("12-05"), make_date("12-12")),
        ("bob", 4, "C", "555", make_date("12-12"), None),
    ],
    log_reports.segment_state_as_of: [
        ("ann", "B", None, make_date("09-01"), make_date("01-01"), make_date("09-01")),
        ("bob", "C", "554", make_date("09-20"), make_date("08-22"), make_date("09-11")),
    ],
    log_reports.segment_transition_matrix: [
        ("2021-09", "A", "B", 1, 1, 0.5),
        ("2021-09", "A", "C", 1, 1, 0.5),
        ("2021-12", "B", "A", 1, 1, 0.5),
        ("2021-12", "B", "C", 1, 1, 0.5),
        ("2021-12", "C", "B", 1, 1, 1.0),
    ],
    log_reports.segment_dwell_times: [
        ("A", 2, 1, 131.5, 131.5, 220.7),
        ("B", 2, 0, 53.5, 53.5, 90.7),
        ("C", 1, 1, 85.0, 85.0, 85.0),
    ],
    log_reports.revenue_by_segment_at_order: [
        ("2021-09", "A", 2, 2, 130),
        ("2021-11", None, 1, 1, 20),
        ("2021-12", "A", 3, 1, 122),
        ("2021-12", "B", 1, 1, 10),
        ("2021-12", None, 6, 5, 46),
    ],
    upkeep.pending_segment_changes: [
        ("ann", "B", "222", "2021-12-21", "changed", "A", "111", "2021-12-18"),
        ("cy", None, None, "2021-12-17", "first_seen", None, None, None),
    ],
    upkeep.segment_previous_state: [
        ("ann", "A", "111", "2021-12-18"),
        ("bob", "B", "222", "2021-12-19"),
        ("dee", "A", "111", "2021-12-20"),
    ],
    upkeep.state_log_reconciliation: [
        ("ann", "category_differs", "A", "2021-12-18", None, "2021-12-15"),
        ("bob", "missing_in_state", None, None, "C", "2021-12-12"),
        ("cy", "missing_in_log", None, "2021-12-17", None, None),
    ],
    order_quality.order_qualification_audit: [
        ("invalid_date", 1, 1, 1, 1),
        ("after_cutoff", 1, 1, 1, 2),
        ("order_type", 1, 1, 1, 3),
        ("status", 1, 1, 1, 4),
        ("unknown_member", 2, 2, 1, 11),
        ("blocked", 1, 1, 1, 7),
        ("member_type", 1, 1, 1, 8),
        ("flagged", 1, 1, 1, 9),
        ("signup", 1, 1, 1, 11),
        ("qualifies", 7, 6, 3, 280),
    ],
    order_quality.repeated_order_impact: [("ann", 3, 1, 220, 170)],
    order_quality.late_order_restatement: [
        ("bob", "553", "333", "Hibernating", "RNP_120+", 1),
        ("cy", "355", "555", "Needs Attention", "Hibernating", 0),
    ],
    segmentation.single_status_member_metrics: [("ann", 1, 4, 220), ("bob", 0, 3, 43)],
    segmentation.consumer_segmentation_run: [
        ("ann", "x", 2, 3, 220, "515", "Needs Attention"),
        ("ann", None, 1, 1, None, "151", "Promising"),
    ],
    segment_reports.segment_value_summary: [
        ("Champions", True, 1, 3, 220, 220 / 280, 1.0),
        ("Hibernating", True, 1, 1, 20, 20 / 280, 30.0),
        ("RNP_120+", True, 1, 2, 40, 40 / 280, 10.0),
        ("RNP_120+", False, 3, 0, 0, 0.0, None),
        ("RNP_60", False, 2, 0, 0, 0.0, None),
    ],
    segment_reports.non_purchaser_audience: [
        ("flagged", 722, "RNP_120+", "flagged"),
        ("future", -2, "RNP_60", "signup"),
        ("house", 722, "RNP_120+", "blocked"),
        ("idle", 30, "RNP_60", "no_orders"),
        ("trader", 722, "RNP_120+", "member_type"),
    ],
    segment_reports.segment_purchase_backtest: [
        ("Hibernating", True, 1, 1, 2, 120, 1.0),
        ("Promising", True, 1, 1, 1, 10, 1.0),
        ("RNP_120+", False, 4, 1, 1, 20, 0.25),
    ],
    segment_reports.churn_rate_by_segment: [
        ("Champions", 1, 1, 1, 1.0, 220),
        ("Hibernating", 1, 1, 1, 1.0, 20),
        ("RNP_120+", 4, 1, 0, 0.0, 0),
        ("RNP_60", 2, 0, 0, None, 0),
    ],
    repeat_purchases.purchase_cohort_retention: [
        ("2021-09", 0, 2, 2, 2, 130, 1.0, 130),
        ("2021-09", 1, 2, 0, 0, 0, 0.0, 130),
        ("2021-09", 2, 2, 0, 0, 0, 0.0, 130),
        ("2021-09", 3, 2, 2, 3, 130, 1.0, 260),
        ("2021-11", 0, 1, 1, 1, 20, 1.0, 20),
        ("2021-11", 1, 1, 0, 0, 0, 0.0, 20),
    ],
    churn_data.churn_holdout_overlap: [(0, 0, 0, None), (1, 3, 1, 1 / 3)],
}

# For larger results: the total row count, a filter condition, and the expected matching rows.
EXPECTED_SUBSETS = {
    log_reports.segment_daily_headcount: (
        352 * 3,
        "as_of = '2021-09-11'",
        [
            (make_date("09-11"), "A", 0, 0, 1),
            (make_date("09-11"), "B", 1, 0, 0),
            (make_date("09-11"), "C", 1, 1, 0),
        ],
    ),
    order_quality.daily_order_volume: (
        113,
        "order_day >= '2021-12-19'",
        [
            (make_date("12-19"), 0, 0, 0, 0),
            (make_date("12-20"), 2, 1, 1, 120),
            (make_date("12-21"), 1, 1, 0, 0),
            (make_date("12-22"), 8, 8, 0, 53),
        ],
    ),
    segment_reports.segment_rule_coverage: (
        125,
        "n_members > 0 OR rfm_score = '112'",
        [
            ("111", "Champions", 1, 220, 1 / 3),
            ("112", "Champions", 0, 0, 0.0),
            ("333", None, 1, 40, 1 / 3),
            ("555", "Hibernating", 1, 20, 1 / 3),
        ],
    ),
    churn_data.churn_column_profile: (
        16,
        "n_missing > 0",
        [
            ("churn", "numeric", 6, 1, 2),
            ("login_device", "categorical", 6, 1, 3),
            ("tenure", "numeric", 6, 2, 2),
        ],
    ),
    churn_data.churn_categorical_levels: (
        8,
        "share < 1",
        [
            ("login_device", "Mobile", 3, 0.5),
            ("login_device", "Mobile Phone", 1, 1 / 6),
            ("login_device", "Tablet", 1, 1 / 6),
            ("login_device", None, 1, 1 / 6),
        ],
    ),
    churn_data.churn_one_hot_levels: (
        7,
        "column_name IN ('login_device', 'gender')",
        [
            ("login_device", "Mobile", 0, 1, 3),
            ("login_device", None, 1, 1, 0),
            ("login_device", "Tablet", None, 0, 1),
            ("gender", "F", 3, 2, 4),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shop")
    for table_name, rows in TABLES.items():
        add_file(data_dir, table_name, rows)
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, shop, job):
    assert_same_rows(job(spark, shop).collect(), EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED_SUBSETS, ids=lambda job: job.__name__)
def test_job_returns_expected_count_and_subset(spark, shop, job):
    result_df, (expected_count, condition, expected_rows) = (
        job(spark, shop),
        EXPECTED_SUBSETS[job],
    )
    assert result_df.count() == expected_count
    assert_same_rows(result_df.filter(condition).collect(), expected_rows)


def test_catch_up_skips_members_back_in_original_segment(spark, shop):
    (row,) = marketing.marketing_sync_catch_up(spark, shop).collect()
    assert row[:3] == ("ann", "B", "A")
    assert json.loads(row.message)["value"]["attributes"] == {"RFM Category": "A"}


def test_audit_writes_invalid_orders(spark, shop, output):
    order_quality.order_qualification_audit(spark, shop, output=output)
    assert collect_sorted_rows(
        Table(spark, f"{output}/faulty_orders").read().drop("loaded_at")
    ) == [
        (11, "stranger", "2021-12-22", "unknown_member"),
        (12, None, "2021-12-22", "unknown_member"),
        (7, "ann", "2021-02-30", "invalid_date"),
    ]


def test_duplicate_report_is_saved(spark, shop, output):
    assert collect_sorted_rows(
        churn_data.churn_duplicate_report(spark, shop, output)
    ) == [(*TESTED[1:], 2, 1)]
    expected = {"has_duplicates": True, "n_groups": 1, "n_extra_rows": 1, "version": 1}
    assert last_report(spark, output, "duplicates") == expected
