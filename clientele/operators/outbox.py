"""Batch segment changes into profile updates and deliver them from the executors."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clientele.config import (
    PROFILE_UPDATE_FORMAT,
    REQUEST_HEADERS,
    SINGLE_OFFER,
    UNTHROTTLED,
    MessageFormat,
    RetryPolicy,
    ThrottlePolicy,
)
from clientele.functions.messages import (
    collect_json_array,
    parse_message,
    build_profile_message,
    split_messages,
)
from clientele.operators.history import get_latest_per_member
from clientele.operators.ranking import with_row_numbers
from clientele.operators.timeline import get_segments_as_of
from clientele.schemas import BOOLEAN, INT, STRING, struct

# Takes the batch ID, JSON body and request headers, and returns whether the batch was accepted.
Sender = Callable[[str, str, Mapping[str, str]], bool]
OUTCOMES_SCHEMA = struct(attempt=INT, accepted=BOOLEAN, outcome=STRING, error=STRING)
_RECEIPT_BATCH_SIZE = 10_000


def get_daily_delta(log: DataFrame, day: date) -> DataFrame:
    """Return the members logged on ``day`` with their new segment (``new_rfm``)."""
    changes = get_latest_per_member(log.where(F.col("created_on") == day.isoformat()))
    return changes.select("member_id", F.col("category").alias("new_rfm"))


def get_net_changes(log: DataFrame, synced_until: date, day: date) -> DataFrame:
    """Return members whose segment on ``day`` differs from their segment on ``synced_until``."""
    members = get_segments_as_of(log, synced_rfm=synced_until, new_rfm=day)
    new_segment = F.col("new_rfm")
    return members.where(
        new_segment.isNotNull() & ~new_segment.eqNullSafe(F.col("synced_rfm"))
    )


def with_messages(
    changes: DataFrame, message_format: MessageFormat = PROFILE_UPDATE_FORMAT
) -> DataFrame:
    """Add a ``message`` column with each member's ``new_rfm`` update for the marketing platform."""
    message = build_profile_message(
        F.col("member_id"), F.col("new_rfm"), message_format
    )
    return changes.withColumn("message", message)


def assign_batch_numbers(
    changes: DataFrame, order_by: Sequence[str], batch_size: int
) -> DataFrame:
    """Assign zero-based batch numbers in ``order_by`` order. Only the last batch can be partial."""
    return with_row_numbers(changes, order_by).withColumn(
        "batch_no", F.expr(f"row_no div {batch_size:d}")
    )


def build_batch_payloads(messages: DataFrame, batch_col: str = "batch_no") -> DataFrame:
    """Build a JSON array per batch of numbered messages, plus ``dates`` if they are dated."""
    aggs = [
        F.count("*").cast("int").alias("n_messages"),
        collect_json_array("message", order="row_no").alias("payload"),
    ]
    if "created_on" in messages.columns:
        ordered_dates = F.sort_array(F.collect_list(F.struct("row_no", "created_on")))
        aggs.append(ordered_dates["created_on"].alias("dates"))
    return messages.groupBy(batch_col).agg(*aggs)


def unpack_batches(batches: DataFrame) -> DataFrame:
    """Explode batches into ``batch_id, batch_no, message, created_on, member_id, new_rfm``."""
    dated_messages = F.arrays_zip(split_messages("payload"), "dates")
    messages = batches.select(
        "batch_id", "batch_no", F.inline(dated_messages).alias("message", "created_on")
    )
    return messages.withColumns(parse_message("message"))


def build_sync_outbox(
    log: DataFrame, day: date, message_format: MessageFormat = PROFILE_UPDATE_FORMAT
) -> DataFrame:
    """Build the request bodies for one day's changes as ``batch_no, n_messages, payload``."""
    batched_changes = assign_batch_numbers(
        get_daily_delta(log, day), ["member_id"], message_format.batch_size
    )
    return build_batch_payloads(with_messages(batched_changes, message_format))


def deliver_batches(
    batches: DataFrame,
    sender: Sender,
    num_connections: int,
    retries: RetryPolicy = SINGLE_OFFER,
    set_aside: bool = False,
    partition_key: Column | str = "batch_id",
    throttle: ThrottlePolicy = UNTHROTTLED,
) -> DataFrame:
    """Send each ``payload`` via ``sender`` from ``num_connections`` tasks and return receipts.

    Each attempt produces a receipt: the batch's row without the payload, plus the
    ``OUTCOMES_SCHEMA`` columns. The ``outcome`` is ``accepted`` or ``refused``. If ``set_aside``
    is true, a batch's final failure is marked ``set_aside`` (dead-lettered) instead. An exception
    from the sender fails only that attempt. Batches with the same ``partition_key`` are processed
    sequentially in ``batch_no`` order. Batches skipped because of ``throttle`` get no receipt.

    Every evaluation of the result sends the batches, so write it once and read the stored copy.
    A retried task resends under the same ``batch_id``.
    """
    schema = struct(batches.drop("payload").schema, OUTCOMES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    rate_limit = throttle.offers_per_second
    interval = num_connections / rate_limit if rate_limit else 0.0

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        connection = _RateLimitedConnection(
            sender, retries, interval, throttle.stop_after_refusals
        )
        pending = (
            batch
            for record_batch in record_batches
            for batch in record_batch.to_pylist()
        )
        receipts = connection.deliver(pending, "set_aside" if set_aside else "refused")
        while receipt_chunk := list(islice(receipts, _RECEIPT_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(receipt_chunk, arrow_schema)

    partitioned = batches.repartition(
        num_connections, partition_key
    ).sortWithinPartitions("batch_no")
    return partitioned.mapInArrow(send_partition, schema)


class _RateLimitedConnection:
    """Sends a task's requests at least ``interval`` seconds apart, also delaying the first."""

    def __init__(
        self,
        sender: Sender,
        retries: RetryPolicy,
        interval: float,
        max_consecutive_failures: int | None,
    ):
        self._sender = sender
        self._retries = retries
        self._interval = interval
        self._most_refusals = max_consecutive_failures
        self._refusals = 0
        self._last_offer = time.monotonic()

    def deliver(self, batches: Iterable[dict], failure_outcome: str) -> Iterator[dict]:
        """Send batches and yield a receipt per attempt, stopping if the circuit breaker trips.

        A batch's last failure gets ``failure_outcome`` only once an outage has been ruled out.
        """
        pending_receipts: list[dict] = []
        for batch in batches:
            *earlier_receipts, last_receipt = self._offers(batch)
            yield from earlier_receipts
            if self._is_down():
                yield from (*pending_receipts, last_receipt)
                return
            pending_receipts.append(last_receipt)
            if last_receipt["accepted"] or self._most_refusals is None:
                yield from _finalize_receipts(pending_receipts, failure_outcome)
                pending_receipts = []
        yield from _finalize_receipts(pending_receipts, failure_outcome)

    def _offers(self, batch: dict) -> Iterator[dict]:
        for attempt in range(1, self._retries.attempts + 1):
            if attempt > 1:
                time.sleep(self._retries.pause_seconds * 2 ** (attempt - 2))
            accepted, error = self._offer(batch)
            self._refusals = 0 if accepted else self._refusals + 1
            outcome = "accepted" if accepted else "refused"
            yield dict(
                batch, attempt=attempt, accepted=accepted, outcome=outcome, error=error
            )
            if accepted or self._is_down():
                return

    def _offer(self, batch: dict) -> tuple[bool, str | None]:
        if self._interval:
            time.sleep(max(self._last_offer + self._interval - time.monotonic(), 0))
            self._last_offer = time.monotonic()
        try:
            accepted = self._sender(
                batch["batch_id"], batch["payload"], dict(REQUEST_HEADERS)
            )
        except Exception as error:
            return False, f"{type(error).__name__}: {error}"
        return bool(accepted), None

    def _is_down(self) -> bool:
        return self._refusals == self._most_refusals


def _finalize_receipts(receipts: list[dict], failure_outcome: str) -> Iterator[dict]:
    return (r if r["accepted"] else r | {"outcome": failure_outcome} for r in receipts)
