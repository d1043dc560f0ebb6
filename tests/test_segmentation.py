from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientele.config import AS_OF, METRICS, STANDARD_SEGMENTS, PurchaseRules
from clientele.functions.dates import account_age_days, parse_iso_date, tenure_bucket
from clientele.functions.scores import recency_score, value_score
from clientele.plans import segmentation, segmentation_sql
from clientele.runtime import create_literal_df
from clientele.schemas import DATE, INT, STRING, SchemaError, struct
from clientele.sources.inputs import read_segment_rules, run_sql, scan_table
from clientele.sources.tables import Table
from tests.support import (
    add_file,
    assert_matches_sql,
    collect_sorted_rows,
    get_sample_data_dir,
)

OLD_SIGNUP_DATE = date(2020, 1, 1)


def make_member(member_id, kind="consumer", flag=0, signup=OLD_SIGNUP_DATE):
    return member_id, kind, flag, signup, None


def make_order(order_id, member_id, amount=10, day="2021-12-22", kind=0, status=15):
    decimal_amount = None if amount is None else Decimal(amount)
    return (
        order_id,
        member_id,
        None,
        kind,
        status,
        decimal_amount,
        day,
        datetime(2021, 12, 22),
    )


def shop(data_dir, members, orders, blocked=()):
    add_file(data_dir, "members", members)
    add_file(data_dir, "member_orders", orders)
    add_file(data_dir, "blocked_members", zip(blocked))
    return data_dir


def evaluate(spark, kind, column_name, values, expression):
    df = create_literal_df(spark, zip(values), struct(**{column_name: kind}))
    return [row[0] for row in df.select(expression).collect()]


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2021-02-29",
        "2021-2-01",
        "2021-02-01 ",
        "2021-02-01\n",
        "0000-01-01",
        None,
    ]
    invalid_dates.append("\N{FULLWIDTH DIGIT TWO}021-02-01")
    parsed = evaluate(
        spark, STRING, "text", ["2020-02-29", *invalid_dates], parse_iso_date("text")
    )
    assert parsed == [date(2020, 2, 29)] + [None] * len(invalid_dates)


def test_tenure_is_measured_to_day_after_as_of_date(spark):
    expected_buckets = {
        date(2021, 12, 25): "RNP_60",
        date(2021, 10, 24): "RNP_60",
        date(2021, 10, 23): "RNP_120",
        date(2021, 8, 25): "RNP_120",
        date(2021, 8, 24): "RNP_120+",
        None: "RNP_120+",
    }
    actual = evaluate(
        spark,
        DATE,
        "signup_date",
        expected_buckets,
        tenure_bucket(account_age_days(AS_OF)),
    )
    assert actual == list(expected_buckets.values())


def test_ties_share_a_score_and_duplicate_cut_points_skip_scores(spark):
    cuts = list(map(Decimal, ("1", "1", "1.4", "3.4")))
    values = [1, 2, 3, 5, None]
    assert evaluate(spark, INT, "x", values, recency_score(F.col("x"), cuts)) == [
        1,
        4,
        4,
        5,
        5,
    ]
    assert evaluate(spark, INT, "x", values, value_score(F.col("x"), cuts)) == [
        5,
        2,
        2,
        1,
        1,
    ]


def test_null_cut_point_is_treated_as_below_all_values(spark):
    assert evaluate(
        spark, INT, "x", [-9, 9], recency_score(F.col("x"), [None] * 4)
    ) == [5, 5]


def test_all_members_are_unscored_without_purchasers(spark, data_dir):
    segments_df = segmentation.rfm_segments(
        spark, shop(data_dir, [make_member("a")], [])
    )
    assert collect_sorted_rows(segments_df) == [("a", "RNP_120+", "000", "2021-12-22")]


def test_rfm_metrics_match_hand_computed_values(spark, data_dir):
    ineligible = [
        make_member("retailer", kind="retailer"),
        make_member("untyped", kind=None),
        make_member("flagged", flag=1),
        make_member("blocked"),
        make_member("listed"),
        make_member("future", signup=date(2021, 12, 23)),
    ]
    members = ineligible + [
        make_member(member_id) for member_id in ("cutoff", "twice", "free", "failed")
    ]
    orders = [make_order(n, row[0]) for n, row in enumerate(ineligible)] + [
        make_order(10, "cutoff"),
        make_order(11, "cutoff", day="2021-12-23"),
        make_order(12, "twice", day="2021-12-20"),
        make_order(12, "twice", day="2021-12-19"),
        make_order(13, "free", amount=None),
        make_order(14, "failed", kind=1),
        make_order(15, "failed", status=13),
        make_order(16, "stranger"),
    ]
    shop(data_dir, members, orders, blocked=["blocked"])
    rules = PurchaseRules(blocked_ids=("listed",))
    metrics_df = segmentation.member_rfm_metrics(spark, data_dir, rules=rules)
    assert {row[0]: row[1:5] for row in metrics_df.collect()} == {
        **{row[0]: (0, 0, 0, False) for row in ineligible},
        "cutoff": (0, 1, 10, True),
        "twice": (2, 1, 20, True),
        "free": (0, 1, 0, True),
        "failed": (0, 0, 0, False),
    }


def test_single_purchaser_is_promising_and_invalid_order_dates_are_quarantined(
    spark, data_dir, output
):
    shop(
        data_dir,
        [make_member("a"), make_member("b")],
        [make_order(1, "a"), make_order(2, "b", day="22/12/2021")],
    )
    assert collect_sorted_rows(
        segmentation.rfm_segments(spark, data_dir, output=output)
    ) == [
        ("a", "Promising", "155", "2021-12-22"),
        ("b", "RNP_120+", "000", "2021-12-22"),
    ]
    quarantine_df = Table(spark, f"{output}/quarantined_orders").read()
    assert collect_sorted_rows(quarantine_df.select("order_id", "reason")) == [
        (2, "invalid_date")
    ]

    add_file(
        data_dir,
        "member_orders",
        [make_order(2, "b", day="22/12/2021"), make_order(3, "b", day="")],
    )
    for _ in range(2):
        segmentation.rfm_segments(spark, data_dir, output=output)
    quarantine_df = Table(spark, f"{output}/quarantined_orders").read()
    assert collect_sorted_rows(quarantine_df.select("order_id")) == [(2,), (2,), (3,)]


def test_unmapped_label_applies_to_purchasers_without_a_rule(spark, awkward_dir):
    rows = segmentation.rfm_segments(
        spark, awkward_dir, unmapped_label="Other"
    ).collect()
    unmapped = [row for row in rows if row.rfm_score not in (*STANDARD_SEGMENTS, "000")]
    assert unmapped and unmapped == [row for row in rows if row.category == "Other"]


def test_segments_match_reference_sql_on_sample_data(spark):
    sample_dir = get_sample_data_dir("sf0.01")
    assert read_segment_rules(spark, sample_dir) == STANDARD_SEGMENTS
    segments_df = segmentation.rfm_segments(spark, sample_dir)
    assert_matches_sql(segments_df, segmentation_sql.RFM_SEGMENTS, sample_dir)


def test_approximate_segments_match_stored_cut_points(spark, output):
    sample_dir = get_sample_data_dir("sf0.01")
    rows = segmentation.rfm_segments_approx(spark, sample_dir, output=output).collect()
    purchasers = [row for row in rows if row.frequency]
    assert all(row.rfm_score == "000" for row in rows if not row.frequency)

    stored_cuts = Table(spark, f"{output}/cuts").read().collect()
    for metric, percentile, cut, count in (
        stored_cuts + segmentation.rfm_cuts_approx(spark, sample_dir).collect()
    ):
        values, quantile = [float(row[metric]) for row in purchasers], percentile / 100
        assert count == len(values)
        assert (
            sum(value < float(cut) for value in values)
            <= (quantile + 0.001) * count + 1
        )
        assert (
            sum(value <= float(cut) for value in values)
            >= (quantile - 0.001) * count - 1
        )

    cuts_by_metric = defaultdict(list)
    for row in stored_cuts:
        cuts_by_metric[row.metric].append(row.cut)
    for row in purchasers:
        r, f, m = (
            sum(cut < row[metric] for cut in cuts_by_metric[metric])
            for metric in METRICS
        )
        assert row.rfm_score == f"{1 + r}{5 - f}{5 - m}"
        assert row.category == STANDARD_SEGMENTS.get(row.rfm_score, row.category)


def test_scoring_from_csv_extract_does_not_read_orders(spark, tmp_path):
    extract_path = tmp_path / "metrics.csv"
    lines = [f"00{n},{10 * n}.05,{n + 1},{10 * n}" for n in range(6)]
    header = "member_id,total_payable_amount,order_count,diff_in_date"
    extract_path.write_text("\r\n".join([header, *lines]))
    scored_df = segmentation.rfm_scores_from_csv(
        spark, "nowhere", extract=str(extract_path)
    )
    assert collect_sorted_rows(scored_df.select("member_id", "rfm_score")) == [
        (f"00{n}", code)
        for n, code in enumerate(["155", "155", "244", "333", "422", "511"])
    ]


def test_rejects_input_with_invalid_schema(spark, data_dir):
    members_df = spark.sql("SELECT 1 AS member_id, 'x' AS member_type")
    members_df.write.parquet(f"{data_dir}/members.parquet")
    with pytest.raises(
        SchemaError, match="member_id is int, not string; is_flagged is missing"
    ):
        scan_table(spark, data_dir, "members")


def test_rejects_multiple_rules_for_same_rfm_score(spark, data_dir):
    add_file(data_dir, "segment_rules", [("111", "Champions"), ("111", "Loyalist")])
    with pytest.raises(ValueError, match="more than one rule"):
        read_segment_rules(spark, data_dir)


def test_parameter_binding_prevents_sql_injection(spark, data_dir):
    shop(data_dir, [make_member("a"), make_member("' OR true --")], [])
    query = "SELECT member_id FROM {members} WHERE member_id = :id AND signup_date <= :as_of"
    result_df = run_sql(spark, data_dir, query, {"id": "' OR true --", "as_of": AS_OF})
    assert collect_sorted_rows(result_df) == [("' OR true --",)]
