"""Deliver out-of-order changes to the marketing platform in date order for each member."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.config import (
    PROFILE_UPDATE_FORMAT,
    THREE_OFFERS,
    UNTHROTTLED,
    RetryPolicy,
    ThrottlePolicy,
)
from clientele.operators.outbox import Sender, build_batch_payloads
from clientele.runtime import materialize
from clientele.schemas import LONG, STRING, struct
from clientele.sources.clustered import KeyedTable
from clientele.sources.tables import Table
from clientele.stores.outbox import MarketingOutbox

MESSAGES_PER_LANE = 10_000

_CHANGES = struct(member_id=STRING, created_on=STRING, new_rfm=STRING, message=STRING)
_PLANNED_MESSAGES = struct(_CHANGES, mailing=LONG, batch_no=LONG, row_no=LONG)
_LAST_ACCEPTED = struct(member_id=STRING, accepted_on=STRING)


class OrderedDelivery:
    """Sends messages in mailings (groups of batches), completing each before planning the next.

    A mailing is hash-partitioned by member into lanes. Each lane is batched in date order and sent
    sequentially by one task, so only its last batch can be partial. A message older than one
    already accepted for the same member is stale and is written to ``overtaken`` instead of being
    sent. New messages are deferred while ``throttle`` leaves batches of a mailing pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sender: Sender,
        retries: RetryPolicy = THREE_OFFERS,
        batch_size: int = PROFILE_UPDATE_FORMAT.batch_size,
        throttle: ThrottlePolicy = UNTHROTTLED,
    ):
        self.outbox = MarketingOutbox(spark, folder)
        self.overtaken = Table(spark, f"{folder}/overtaken", _CHANGES)
        self._planned = Table(spark, f"{folder}/planned", _PLANNED_MESSAGES)
        self._accepted = KeyedTable(
            spark, f"{folder}/last_accepted", _LAST_ACCEPTED, "member_id"
        )
        self._deliver = partial(
            self.outbox.deliver,
            sender=sender,
            retries=retries,
            set_aside=True,
            throttle=throttle,
        )
        self._batch_size = batch_size

    def catch_up(
        self, last_arrival_no: int, read_since: Callable[[int], DataFrame]
    ) -> None:
        """Resume any incomplete mailing, then send all messages not yet assigned to a mailing."""
        next_arrival_no = self._planned.notes.get("mailing", -1) + 1
        if self._finish() and last_arrival_no >= next_arrival_no:
            self._plan(last_arrival_no, read_since(next_arrival_no))
            self._finish()

    def sent(self) -> DataFrame:
        """Return each attempted message with its batch, batch outcome and send order (``turn``)."""
        mailing = F.substring_index("batch_id", "/", 1).cast(LONG).alias("mailing")
        outcomes = (
            self.outbox.receipts()
            .groupBy(mailing, "batch_no", "batch_id")
            .agg(
                F.count("*").cast("int").alias("attempts"),
                F.max("accepted").alias("accepted"),
            )
        )
        seq_no = F.shiftleft("mailing", 40) + F.col("batch_no")
        position = F.col("row_no").cast("int").alias("position")
        columns = (
            *_CHANGES.names,
            "batch_id",
            position,
            "attempts",
            "accepted",
            seq_no.alias("turn"),
        )
        return (
            self._planned.read()
            .join(outcomes, ["mailing", "batch_no"])
            .select(*columns)
        )

    def _plan(self, mailing: int, messages: DataFrame) -> None:
        joined = materialize(
            messages.join(self._accepted.lookup(messages), "member_id", "left")
        )
        is_stale = (F.col("created_on") < F.col("accepted_on")).eqNullSafe(True)
        self.overtaken.put(joined.filter(is_stale), str(mailing))

        num_lanes = max(1, math.ceil(joined.count() / MESSAGES_PER_LANE))
        lane = F.pmod(F.xxhash64("member_id"), F.lit(num_lanes))
        lane_window = Window.partitionBy(lane).orderBy(
            "created_on", "member_id", "new_rfm"
        )
        ranked = joined.filter(~is_stale).withColumn(
            "place", F.row_number().over(lane_window) - 1
        )
        batch_columns = {
            "mailing": F.lit(mailing),
            "batch_no": F.expr(f"place div {self._batch_size:d}") * num_lanes + lane,
            "row_no": F.col("place") % self._batch_size,
        }
        planned = ranked.withColumns(batch_columns).to(_PLANNED_MESSAGES)
        self._planned.put(planned, str(mailing), mailing=mailing, lanes=num_lanes)

    def _finish(self) -> bool:
        """Deliver the latest mailing and return True if no batches remain pending."""
        metadata = self._planned.notes
        if metadata.get("mailing") == self._accepted.table.notes.get("mailing"):
            return True
        mailing = str(metadata["mailing"])
        lane = F.col("batch_no") % metadata["lanes"]
        planned = self._planned.read([mailing])
        self.outbox.put(mailing, build_batch_payloads(planned))
        if self._deliver(mailing, lane=lane):
            return False
        accepted = planned.join(
            self.outbox.receipts(mailing).filter("accepted"), "batch_no", "semi"
        )
        latest_dates = accepted.groupBy("member_id").agg(
            F.max("created_on").alias("accepted_on")
        )
        self._accepted.upsert(materialize(latest_dates), mailing=metadata["mailing"])
        return True
