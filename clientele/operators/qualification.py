"""Member eligibility and order qualification rules. A null value fails any check on it."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.config import DEFAULT_PURCHASE_RULES, PurchaseRules
from clientele.functions.dates import parse_iso_date
from clientele.functions.values import first_failed_check
from clientele.operators.joins import lookup_join, prefilter_by_join_keys
from clientele.runtime import materialize

# Columns used to trace an invalid order row back to the source, plus its order date.
ROW_KEY_COLUMNS = ("order_id", "member_id", "order_date", "loaded_at")

# Possible audit results for an order row, in evaluation order.
ORDER_AUDIT_REASONS = (
    "invalid_date",
    "after_cutoff",
    "order_type",
    "status",
    "unknown_member",
    "blocked",
    "member_type",
    "flagged",
    "signup",
    "qualifies",
)


class SegmentationInputs(NamedTuple):
    """Input tables for segmentation. ``members`` and ``blocked`` are unique on member ID."""

    members: DataFrame
    orders: DataFrame
    blocked: DataFrame

    def eligible(
        self, as_of: date, rules: PurchaseRules = DEFAULT_PURCHASE_RULES
    ) -> DataFrame:
        return filter_eligible_members(self.members, self.blocked, as_of, rules)


def _build_order_predicates(rules: PurchaseRules) -> dict[str, Column]:
    allow_any_type = rules.order_types is None
    return {
        "order_type": (
            F.lit(True)
            if allow_any_type
            else F.col("order_type").isin(*rules.order_types)
        ),
        "status": F.col("status_id").isin(*rules.statuses),
    }


def _build_member_predicates(as_of: date, rules: PurchaseRules) -> dict[str, Column]:
    member_type = F.col("member_type")
    if rules.member_type is None:
        is_allowed_type = member_type != rules.excluded_member_type
    else:
        is_allowed_type = member_type == rules.member_type
    return {
        "blocked": ~F.col("member_id").isin(list(rules.blocked_ids)),
        "member_type": is_allowed_type,
        "flagged": F.col("is_flagged") == 0,
        "signup": F.col("signup_date") <= F.lit(as_of),
    }


def filter_qualifying_orders(
    orders: DataFrame, as_of: date | None, rules: PurchaseRules = DEFAULT_PURCHASE_RULES
) -> DataFrame:
    """Return successful purchases dated on or before ``as_of``, with a parsed ``order_day``.

    Valid ISO dates sort as strings, so the cutoff is pushed down along with the other filters.
    """
    for predicate in _build_order_predicates(rules).values():
        orders = orders.filter(predicate)
    if as_of is not None:
        orders = orders.filter(F.col("order_date") <= as_of.isoformat())
    valid_orders = orders.filter(parse_iso_date("order_date").isNotNull())
    return valid_orders.withColumn("order_day", F.col("order_date").try_cast("date"))


def find_invalid_date_orders(orders: DataFrame) -> DataFrame:
    """Return rows without a valid order date, tagged with the rejection ``reason``."""
    invalid_orders = orders.filter(parse_iso_date("order_date").isNull())
    return invalid_orders.withColumn("reason", F.lit("invalid_date"))


def filter_eligible_members(
    members: DataFrame,
    blocked: DataFrame,
    as_of: date,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Return unflagged, unblocked members of an allowed type who signed up by ``as_of``."""
    for predicate in _build_member_predicates(as_of, rules).values():
        members = members.filter(predicate)
    return members.join(blocked, "member_id", "anti")


def get_member_eligibility(
    inputs: SegmentationInputs,
    as_of: date,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Return all members with their first failed check in ``ineligible`` (null if eligible)."""
    blocklist = inputs.blocked.select("member_id", F.lit(True).alias("_listed"))
    predicates = _build_member_predicates(as_of, rules)
    predicates["blocked"] &= F.col("_listed").isNull()
    members = inputs.members.join(blocklist, "member_id", "left")
    return members.withColumn("ineligible", first_failed_check(predicates)).drop(
        "_listed"
    )


class OrderAudit:
    """Assigns each order row a ``reason``: the first of ``ORDER_AUDIT_REASONS`` that applies.

    Only the member IDs found in the orders are materialized, with their row count and eligibility.
    """

    def __init__(
        self,
        inputs: SegmentationInputs,
        as_of: date,
        rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
    ):
        self._orders = inputs.orders
        order_day = parse_iso_date("order_date")
        date_predicates = {
            "invalid_date": order_day.isNotNull(),
            "after_cutoff": order_day <= F.lit(as_of),
        }
        self._own_fault = first_failed_check(
            date_predicates | _build_order_predicates(rules)
        ).alias("own_fault")
        member_reason = F.coalesce("ineligible", F.lit("qualifies")).alias("verdict")
        members = get_member_eligibility(inputs, as_of, rules).select(
            "member_id", member_reason
        )
        accounts = (
            inputs.orders.groupBy("member_id")
            .count()
            .join(members, "member_id", "left")
        )
        self._accounts = materialize(accounts.fillna({"verdict": "unknown_member"}))

    def orders(self) -> DataFrame:
        """Return ``n_rows`` and total ``amount`` per ``reason, member_id, order_id``."""
        totals = self._orders.groupBy(self._own_fault, "member_id", "order_id").agg(
            F.count("*").alias("n_rows"), F.sum("amount").alias("amount")
        )
        return self._with_reason(totals)

    def faulty_rows(self) -> DataFrame:
        """Return rows with an upstream data quality issue: an invalid date or an unknown member.

        Rows of known members are dropped during the scan unless their date is invalid. Those rows
        get a null lookup key, which is always included in the candidate keys.
        """
        order_rows = self._orders.select(*ROW_KEY_COLUMNS, self._own_fault)
        lookup_key = F.when(
            ~F.col("own_fault").eqNullSafe("invalid_date"), F.col("member_id")
        )
        unknown_member_id = F.when(
            F.col("verdict") == "unknown_member", F.col("member_id")
        )
        candidate_keys = self._accounts.select(
            F.explode(F.array(unknown_member_id, F.lit(None))).alias("suspect")
        )
        prefiltered = prefilter_by_join_keys(
            order_rows.withColumn("suspect", lookup_key),
            candidate_keys.distinct(),
            ["suspect"],
        )
        audited = self._with_reason(prefiltered).select(*ROW_KEY_COLUMNS, "reason")
        return audited.filter(F.col("reason").isin("invalid_date", "unknown_member"))

    def _with_reason(self, df: DataFrame) -> DataFrame:
        member_reasons = self._accounts.drop("count")
        key_counts = self._accounts
        joined = lookup_join(
            df, member_reasons, "member_id", key_counts=key_counts, deal_by="order_id"
        )
        return joined.withColumn(
            "reason", F.coalesce("own_fault", "verdict", F.lit("unknown_member"))
        )
