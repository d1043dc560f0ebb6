"""Redrive profile updates from dead-lettered batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import (
    PROFILE_UPDATE_FORMAT,
    SINGLE_OFFER,
    UNTHROTTLED,
    RetryPolicy,
    ThrottlePolicy,
)
from clientele.operators.joins import prefilter_by_join_keys
from clientele.operators.outbox import (
    Sender,
    build_batch_payloads,
    assign_batch_numbers,
    unpack_batches,
)
from clientele.runtime import materialize
from clientele.schemas import LONG, STRING, struct
from clientele.sources.tables import Table
from clientele.stores.outbox import MarketingOutbox

MAILING = "redrive"
_ORIGIN = struct(
    member_id=STRING,
    created_on=STRING,
    new_rfm=STRING,
    message=STRING,
    old_batch_id=STRING,
    old_batch_no=LONG,
)
PLAN = struct(_ORIGIN, outcome=STRING, batch_no=LONG, row_no=LONG)


class Redrive:
    """Tracks each dead-lettered message's outcome in a ``redriven`` table next to the outbox.

    A message is ``superseded`` if the outbox has a newer one for the same member; otherwise it is
    ``resent`` in a new batch. New batches are immutable and stay pending until accepted. If a
    message in a pending batch is superseded, the batch is cancelled and its remaining messages
    are rebatched.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_size: int = PROFILE_UPDATE_FORMAT.batch_size,
    ):
        self.outbox = MarketingOutbox(spark, folder)
        self._plan = Table(spark, f"{folder}/redriven", PLAN)
        self._batch_size = batch_size

    def run(
        self,
        sender: Sender,
        connections: int | None = None,
        retries: RetryPolicy = SINGLE_OFFER,
        throttle: ThrottlePolicy = UNTHROTTLED,
    ) -> int:
        """Save the plan and its batches, send pending ones, and return the number still pending."""
        self._revise_plan()
        self.outbox.put(
            MAILING, build_batch_payloads(self._plan.read().dropna(subset="batch_no"))
        )
        return self.outbox.deliver(
            MAILING, sender, connections, retries, throttle=throttle
        )

    def report(self) -> DataFrame:
        """Return each message's ``outcome``, and the batch and run in which it was accepted."""
        accepted = self.outbox.receipts(MAILING).filter("accepted")
        receipts = accepted.select(
            "batch_no", F.col("batch_no").alias("new_batch_no"), "run_no"
        )
        plan = self._plan.read()
        resent = plan.dropna(subset="batch_no").join(receipts, "batch_no", "left")
        messages = resent.unionByName(
            plan.filter(F.isnull("batch_no")), allowMissingColumns=True
        )
        outcome_columns = "old_batch_no", "outcome", "new_batch_no", "run_no"
        return messages.select("member_id", "created_on", "new_rfm", *outcome_columns)

    def _revise_plan(self) -> None:
        plan = self._plan.read()
        is_batched = F.col("batch_no").isNotNull()
        accepted = self.outbox.receipts(MAILING).filter("accepted")
        pending = plan.filter(is_batched).join(accepted, "batch_no", "anti")
        unsent = self._mark_superseded(
            pending.unionByName(self._newly_set_aside(plan), True)
        )
        cancelled = (
            unsent.filter(is_batched & F.col("superseded"))
            .select("batch_no")
            .distinct()
        )
        unassigned = unsent.filter(is_batched).join(cancelled, "batch_no", "semi")
        unassigned = unassigned.unionByName(unsent.filter(~is_batched)).select(
            *_ORIGIN.names, "superseded"
        )
        if unassigned.isEmpty():
            return

        batch_offset = self._plan.notes.get("next_batch_no", 0)
        outcome = F.when(F.col("superseded"), "superseded").otherwise("resent")
        unassigned = unassigned.withColumn("outcome", outcome)
        sort_keys = ["member_id", "message"]
        resent = assign_batch_numbers(
            unassigned.filter("NOT superseded"), sort_keys, self._batch_size
        )
        revised_plan = (
            plan.filter(~is_batched)
            .unionByName(plan.filter(is_batched).join(cancelled, "batch_no", "anti"))
            .unionByName(unassigned.filter("superseded").to(PLAN))
            .unionByName(
                resent.withColumn("batch_no", F.col("batch_no") + batch_offset).to(PLAN)
            )
        )
        num_new_batches = -(-resent.count() // self._batch_size)
        self._plan.replace(revised_plan, next_batch_no=batch_offset + num_new_batches)

    def _newly_set_aside(self, plan: DataFrame) -> DataFrame:
        planned_ids = plan.select(F.col("old_batch_id").alias("batch_id"))
        messages = unpack_batches(
            self.outbox.set_aside().join(planned_ids, "batch_id", "anti")
        )
        return messages.withColumnsRenamed(
            {"batch_id": "old_batch_id", "batch_no": "old_batch_no"}
        )

    def _mark_superseded(self, messages: DataFrame) -> DataFrame:
        """Add ``superseded``, unpacking only batches with dates after the earliest message."""
        messages = materialize(messages)
        (min_date,) = messages.agg(F.min("created_on")).first()
        batches = self.outbox.batches().filter(F.array_max("dates") > F.lit(min_date))
        candidates = prefilter_by_join_keys(
            unpack_batches(batches), messages, ["member_id"]
        )
        latest = candidates.groupBy("member_id").agg(
            F.max("created_on").alias("newest")
        )
        is_superseded = (F.col("newest") > F.col("created_on")).eqNullSafe(True)
        flagged = messages.join(latest, "member_id", "left").withColumn(
            "superseded", is_superseded
        )
        return materialize(flagged)
