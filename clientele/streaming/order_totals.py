"""Per-member order totals, maintained in the state store as order files arrive."""

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import PurchaseRules
from clientele.functions.dates import account_age_days, days_between
from clientele.functions.values import sum_amounts
from clientele.operators.qualification import (
    filter_eligible_members,
    filter_qualifying_orders,
    find_invalid_date_orders,
)
from clientele.runtime import run_in_parallel
from clientele.schemas import AMOUNT, DATE, INT, LONG, MONEY, STRING, struct
from clientele.sources.arrivals import scan_new_files
from clientele.sources.clustered import KeyedTable
from clientele.sources.inputs import scan_table
from clientele.sources.tables import TieredAppendTable, Table
from clientele.streaming.pacing import TriggerConfig, stream_table_writes

TOTALS = struct(member_id=STRING, frequency=LONG, revenue=MONEY, last_order_date=DATE)
_PURCHASES = struct(member_id=STRING, order_id=LONG, amount=AMOUNT, order_day=DATE)
_SUPPLEMENTS = struct(_PURCHASES, account_days=INT, edition=INT, attempt=STRING)
_MEMBER_TABLES = ("members", "blocked_members")


class OrderTotals:
    """The tables ``metrics``, ``waiting_orders`` and ``quarantined_orders`` of one order stream.

    The state holds every order seen, so that it counts once however far apart its rows arrive, and
    every member's totals. A micro-batch reads no stored table: it writes the totals that it
    changed.

    Rows dated after the cutoff wait. Moving the cutoff begins a new ``edition``, whose *supplement*
    hands the rows that have fallen due to the stream as a second source, so no file is read again.

    ``on_change`` is given the changed totals of eligible purchasers, with ``recency`` and
    ``account_days``. For that the supplement also puts the eligible members into the state, and a
    change in the member tables begins a new edition too. Each edition changes all of them once.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        rules: PurchaseRules,
        on_change: Callable[[DataFrame], None] | None = None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = folder
        self._rules, self._on_change = rules, on_change
        self._metrics = KeyedTable(spark, f"{folder}/metrics", TOTALS, "member_id")
        self._waiting = TieredAppendTable(
            spark, f"{folder}/waiting_orders", _PURCHASES, ["order_day"]
        )
        self._quarantine = TieredAppendTable(spark, f"{folder}/quarantined_orders")
        self._supplements = Table(spark, f"{folder}/supplements", _SUPPLEMENTS)

    @property
    def edition(self) -> int:
        return self._supplements.version

    @property
    def as_of(self) -> date:
        """The cutoff date of the current edition, or ``date.min`` if there is none yet."""
        return date.fromisoformat(
            self._supplements.notes.get("as_of", date.min.isoformat())
        )

    def run(self, as_of: date, trigger: TriggerConfig) -> None:
        """Ingest order files and aggregate rows dated on or before ``as_of``."""
        if as_of < self.as_of:
            raise ValueError(
                f"the metrics are as of {self.as_of} and cannot go back to {as_of}"
            )
        manifests = self._member_manifests() if self._on_change else []
        if (
            as_of > self.as_of
            or None in manifests
            or manifests != self._supplements.notes["members"]
        ):
            if self.edition:
                # An interrupted micro-batch must be replayed with its original cutoff.
                self._stream(replace(trigger, poll_seconds=None))
            self._begin_edition(as_of, manifests)
        self._stream(trigger)

    def read(self) -> DataFrame:
        """Return ``member_id, recency, frequency, revenue`` for eligible purchasers."""
        totals = self._with_recency(self._metrics.read())
        eligible = totals.join(self._eligible(self.as_of), "member_id", "semi")
        return eligible.select("member_id", "recency", "frequency", "revenue")

    def _begin_edition(self, as_of: date, member_manifests: list[dict | None]) -> None:
        day = F.col("order_day")
        df = self._waiting.read().filter(
            (day > self.as_of.isoformat()) & (day <= F.lit(as_of))
        )
        if self._on_change:
            member_columns = {
                "account_days": account_age_days(as_of),
                "edition": F.lit(self.edition + 1),
            }
            eligible_members = self._eligible(as_of).withColumns(member_columns)
            df = df.unionByName(eligible_members, allowMissingColumns=True)
        attempt_id = uuid.uuid4().hex
        df = df.withColumn("attempt", F.lit(attempt_id))
        metadata = {
            "as_of": as_of.isoformat(),
            "members": member_manifests,
            "attempt": attempt_id,
        }
        self._supplements.replace(df.to(_SUPPLEMENTS), **metadata)

    def _stream(self, trigger: TriggerConfig) -> None:
        orders = trigger.watch_table(self._spark, self._data_dir, "member_orders")
        purchases = filter_qualifying_orders(orders, None, self._rules).dropna(
            subset="member_id"
        )
        purchases = purchases.select(*_PURCHASES.names)
        is_due = F.col("order_day") <= self.as_of
        is_committed = F.col("attempt") == self._supplements.notes["attempt"]
        supplement = stream_table_writes(self._supplements).filter(is_committed)
        branches = {
            "totals": _compute_running_totals(
                supplement.unionByName(purchases.filter(is_due), True)
            ),
            "waiting": purchases.filter(~is_due),
            "undated": find_invalid_date_orders(orders),
        }
        trigger.run_with_state(branches, self._absorb, self._folder)

    def _absorb(
        self, batch_id: int, totals: DataFrame, waiting: DataFrame, undated: DataFrame
    ) -> None:
        writes = [
            lambda: self._metrics.upsert(totals.select(*TOTALS.names)),
            lambda: self._waiting.append(waiting, batch_id),
            lambda: self._quarantine.append(undated, batch_id),
        ]
        if self._on_change:
            eligible = self._with_recency(totals).filter(
                F.col("edition") == self.edition
            )
            writes.append(lambda: self._on_change(eligible))
        run_in_parallel(totals.sparkSession, *writes)

    def _member_manifests(self) -> list[dict | None]:
        scans = (
            scan_new_files(self._spark, self._data_dir, name, None)
            for name in _MEMBER_TABLES
        )
        return [scan.manifest for scan in scans]

    def _eligible(self, as_of: date) -> DataFrame:
        members, blocked = (
            scan_table(self._spark, self._data_dir, t) for t in _MEMBER_TABLES
        )
        return filter_eligible_members(members, blocked, as_of, self._rules)

    def _with_recency(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn("recency", days_between(self.as_of, "last_order_date"))


def _compute_running_totals(df: DataFrame) -> DataFrame:
    """Compute each purchaser's totals, plus account age as of their latest eligible edition.

    Only an order's first row increments the frequency. Orders are deduplicated on member and order
    ID together, which spreads a shared account's orders across all tasks and avoids skew.
    """
    orders = (
        df.select("member_id", F.col("order_id").alias("new_order")).dropna().distinct()
    )
    totals = (
        df.unionByName(orders, allowMissingColumns=True)
        .groupBy("member_id")
        .agg(
            F.count("new_order").alias("frequency"),
            sum_amounts("amount").alias("revenue"),
            F.max("order_day").alias("last_order_date"),
            F.max("edition").alias("edition"),
            F.max_by("account_days", "edition").alias("account_days"),
        )
    )
    return totals.filter(F.col("frequency") > 0)
