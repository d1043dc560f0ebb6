"""Order metrics updated incrementally with each delivery, without rescanning historical orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.dates import days_between, date_range
from clientele.functions.values import sum_amounts
from clientele.operators.joins import prefilter_by_join_keys
from clientele.runtime import run_in_parallel, create_literal_df, materialize
from clientele.schemas import DATE, INT, LONG, MONEY, STRING, struct
from clientele.sources.clustered import ClusteredTable, KeyedTable

RUNNING_METRICS = struct(
    member_id=STRING,
    frequency=LONG,
    revenue=MONEY,
    last_order_date=DATE,
    last_delivery=INT,
)
COUNTED_ORDERS = struct(member_id=STRING, order_id=LONG)
PENDING_ORDERS = struct(COUNTED_ORDERS, amount=MONEY, order_day=DATE, delivery_no=INT)


class RunningMetrics:
    """Manages the ``metrics``, ``counted_orders`` and ``waiting_orders`` tables in one folder.

    Revenue and last order date are running aggregates. Frequency is a distinct count, so the keys
    of counted orders are stored for deduplication. Rows dated after the cutoff are deferred until
    the cutoff reaches them. All members are aggregated, since they may become eligible later.

    An update takes effect when its metrics, delivery number and cutoff are committed atomically.
    Uncommitted writes from an interrupted run are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        by_id = F.col("order_id")
        by_day = F.unix_date("order_day")
        self._spark = spark
        self.metrics = KeyedTable(
            spark, f"{folder}/metrics", RUNNING_METRICS, "member_id"
        )
        self._counted = ClusteredTable(
            spark, f"{folder}/counted_orders", COUNTED_ORDERS, by_id
        )
        self._waiting = ClusteredTable(
            spark, f"{folder}/waiting_orders", PENDING_ORDERS, by_day
        )

    @property
    def merged_deliveries(self) -> range:
        return range(*self.metrics.table.notes.get("merged", [0]))

    @property
    def as_of(self) -> date:
        """The current cutoff date of the metrics, or ``date.min`` before the first update."""
        return date.fromisoformat(
            self.metrics.table.notes.get("as_of", date.min.isoformat())
        )

    def merge(self, delivery_no: int, orders: DataFrame, as_of: date) -> None:
        """Merge successful ``orders`` of any date and advance the cutoff to ``as_of``.

        Deliveries are numbered consecutively and must be merged in order. Merging the same
        delivery again is a no-op.
        """
        merged = self.merged_deliveries
        if delivery_no in merged:
            return
        if merged and delivery_no != merged.stop:
            raise ValueError(f"delivery {merged.stop} is due, not {delivery_no}")
        df = orders.dropna(subset="member_id").withColumn(
            "delivery_no", F.lit(delivery_no)
        )
        first_delivery_no = merged.start if merged else delivery_no
        self._step(
            df.to(PENDING_ORDERS), as_of, merged=[first_delivery_no, delivery_no + 1]
        )

    def advance(self, as_of: date) -> None:
        """Advance the cutoff without merging a new delivery."""
        if self.merged_deliveries and as_of != self.as_of:
            self._step(create_literal_df(self._spark, [], PENDING_ORDERS), as_of)

    def with_recency(self, metrics: DataFrame) -> DataFrame:
        """Return ``member_id, recency, frequency, revenue`` for the given stored metrics."""
        recency = days_between(self.as_of, "last_order_date").alias("recency")
        return metrics.select("member_id", recency, "frequency", "revenue")

    def _step(self, df: DataFrame, as_of: date, **metadata) -> None:
        if as_of < self.as_of:
            raise ValueError(
                f"the metrics are as of {self.as_of} and cannot go back to {as_of}"
            )
        step = self.metrics.table.notes.get("steps", 0)
        if step and as_of > self.as_of:
            df = df.unionByName(self._fallen_due(as_of, step))
        due_date = F.when(F.col("order_day") > F.lit(as_of), F.col("order_day")).alias(
            "waits_for"
        )
        orders = materialize(
            df.groupBy(*COUNTED_ORDERS.names, due_date).agg(
                sum_amounts("amount").alias("amount"),
                F.max("order_day").alias("order_day"),
                F.max("delivery_no").alias("delivery_no"),
            )
        )
        due_orders = self._mark_new(orders.filter(F.isnull("waits_for")), step)
        totals, _, _ = run_in_parallel(
            self._spark,
            lambda: materialize(self._new_totals(due_orders)),
            lambda: self._counted.append(due_orders.filter("is_new"), step),
            lambda: self._waiting.append(orders.dropna(subset="waits_for"), step),
        )
        self.metrics.upsert(totals, steps=step + 1, as_of=as_of.isoformat(), **metadata)

    def _fallen_due(self, as_of: date, step: int) -> DataFrame:
        days = date_range(self.as_of + timedelta(days=1), as_of)
        days_df = create_literal_df(self._spark, zip(days), struct(order_day=DATE))
        pending_orders = self._waiting.near(days_df, without_turn=step)
        return pending_orders.filter(F.col("order_day").between(days[0], days[-1]))

    def _mark_new(self, orders: DataFrame, step: int) -> DataFrame:
        """Add ``is_new``, scanning counted orders only in the ID ranges of the incoming orders."""
        if step == 0:
            return orders.withColumn("is_new", F.lit(True))
        keys = COUNTED_ORDERS.names
        candidates = self._counted.near(orders, without_turn=step)
        seen = prefilter_by_join_keys(candidates, orders, keys).withColumn(
            "is_new", F.lit(False)
        )
        return materialize(orders.join(seen, keys, "left").fillna({"is_new": True}))

    def _new_totals(self, due_orders: DataFrame) -> DataFrame:
        is_new = F.col("is_new").cast(LONG)
        increments = due_orders.select(
            "member_id", is_new, "amount", "order_day", "delivery_no"
        )
        return (
            self.metrics.lookup(due_orders)
            .unionByName(increments.toDF(*RUNNING_METRICS.names))
            .groupBy("member_id")
            .agg(
                F.sum("frequency").alias("frequency"),
                sum_amounts("revenue").alias("revenue"),
                F.max("last_order_date").alias("last_order_date"),
                F.max("last_delivery").alias("last_delivery"),
            )
        )
