"""Outbox of batches for the marketing platform, with a receipt for each delivery attempt."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clientele.config import (
    PROFILE_UPDATE_FORMAT,
    SINGLE_OFFER,
    UNTHROTTLED,
    MessageFormat,
    RetryPolicy,
    ThrottlePolicy,
)
from clientele.operators.outbox import (
    OUTCOMES_SCHEMA,
    Sender,
    deliver_batches,
    build_sync_outbox,
)
from clientele.schemas import INT, LONG, STRING, struct
from clientele.sources.tables import Table

BATCHES_PER_WAVE = 500_000

_BATCH = struct(batch_id=STRING, batch_no=LONG, n_messages=INT)
BATCHES = struct(_BATCH, payload=STRING, dates=ArrayType(STRING))
RECEIPTS = struct(_BATCH, OUTCOMES_SCHEMA, run_no=INT)

# Identifies a group of batches sent together, e.g. by the date of the changes they contain.
Mailing = date | str


class MarketingOutbox:
    """Manages the ``outbox`` and ``receipts`` tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._batches = Table(spark, f"{folder}/outbox", BATCHES)
        self._receipts = Table(spark, f"{folder}/receipts", RECEIPTS)

    def fill(
        self,
        log: DataFrame,
        day: date,
        message_format: MessageFormat = PROFILE_UPDATE_FORMAT,
    ) -> None:
        """Overwrite a day's batches with ones built from its change log rows."""
        self.put(day, build_sync_outbox(log, day, message_format))

    def put(
        self, mailing: Mailing, batches: DataFrame, as_of: date | None = None
    ) -> None:
        """Overwrite a mailing's batches with the given ``batch_no, n_messages, payload`` rows.

        ``batch_id`` has the format ``mailing/number/digest``, so an unchanged payload keeps its ID
        and receipts, while a modified payload is treated as unsent. If the ``dates`` column is
        missing, message dates default to ``as_of``, falling back to the mailing name.
        """
        if "dates" not in batches.columns:
            dates = F.array_repeat(F.lit(str(as_of or mailing)), "n_messages")
            batches = batches.withColumn("dates", dates)
        digest = F.substring(F.md5("payload"), 1, 16)
        batch_id = F.concat_ws("/", F.lit(str(mailing)), "batch_no", digest)
        self._batches.put(batches.withColumn("batch_id", batch_id), str(mailing))

    def batches(self, mailing: Mailing | None = None) -> DataFrame:
        return self._batches.read([str(mailing)] if mailing else None)

    def receipts(self, mailing: Mailing | None = None) -> DataFrame:
        return self._receipts.read(self._waves(mailing) if mailing else None)

    def outstanding(self, mailing: Mailing) -> DataFrame:
        """Return batches that have been neither accepted nor dead-lettered."""
        terminal_receipts = self.receipts(mailing).filter(F.col("outcome") != "refused")
        return self.batches(mailing).join(terminal_receipts, "batch_id", "anti")

    def set_aside(self, mailing: Mailing | None = None) -> DataFrame:
        """Return dead-lettered batches with their payloads and last ``error``."""
        dead_letters = self.receipts(mailing).filter(F.col("outcome") == "set_aside")
        return self.batches(mailing).join(
            dead_letters.select("batch_id", "error"), "batch_id"
        )

    def deliver(
        self,
        mailing: Mailing,
        sender: Sender,
        connections: int | None = None,
        retries: RetryPolicy = SINGLE_OFFER,
        set_aside: bool = False,
        lane: Column | str = "batch_id",
        batches_per_wave: int = BATCHES_PER_WAVE,
        throttle: ThrottlePolicy = UNTHROTTLED,
    ) -> int:
        """Send pending batches and return the number still pending.

        Defaults to one connection per core; set ``connections`` to limit load on the receiver.
        Receipts are committed after each wave of batches, so a restart resends at most one wave.
        See ``deliver_batches`` for ``retries``, ``set_aside`` and ``lane``. No further waves start
        once ``throttle`` has stopped a connection.
        """
        connections = connections or self._batches.spark.sparkContext.defaultParallelism
        run_no = len({name.partition(" wave ")[0] for name in self._waves(mailing)}) + 1
        pending = self.outstanding(mailing)
        batch_no = F.col("batch_no")
        min_no, max_no, count = pending.agg(
            F.min(batch_no), F.max(batch_no), F.count("*")
        ).first()
        if not count:
            return 0
        wave_names = []
        for start in range(min_no, max_no + 1, batches_per_wave):
            wave_df = pending.filter(
                batch_no.between(start, start + batches_per_wave - 1)
            )
            receipts = deliver_batches(
                wave_df, sender, connections, retries, set_aside, lane, throttle
            )
            wave_names.append(f"{mailing} run {run_no} wave {len(wave_names) + 1}")
            self._receipts.put(
                receipts.withColumn("run_no", F.lit(run_no)), wave_names[-1]
            )
            unattempted = wave_df.join(
                self._receipts.read(wave_names[-1:]), "batch_id", "anti"
            )
            if throttle.stop_after_refusals and not unattempted.isEmpty():
                break
        return (
            count
            - self._receipts.read(wave_names)
            .filter(F.col("outcome") != "refused")
            .count()
        )

    def _waves(self, mailing: Mailing) -> list[str]:
        return [name for name in self._receipts.parts if name.startswith(f"{mailing} ")]
