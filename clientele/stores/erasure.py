"""Erase deleted accounts from the stored snapshots, change log and orders."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.values import sum_amounts
from clientele.operators.joins import lookup_join
from clientele.runtime import RollingCheckpoint
from clientele.schemas import INPUT_SCHEMAS, LONG, MONEY, STRING, struct
from clientele.sources.folders import VersionLog
from clientele.sources.tables import Table

ORDERS = "member_orders"
HISTORIES = ("segment_snapshots", "segment_log")
ERASURE_COUNTS = struct(
    table_name=STRING,
    day=STRING,
    n_erased=LONG,
    n_rows=LONG,
    n_members=LONG,
    n_consumers=LONG,
    amount=MONEY,
)
# Broadcast the deleted ids up to this size to avoid shuffling the tables.
MOST_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 48


class ErasureIncomplete(RuntimeError):
    """A stored table still contains the id of a deleted account."""


class ErasableTables:
    """The tables ``member_orders``, ``segment_snapshots`` and ``segment_log`` under one folder.

    A table that does not exist yet is read from ``sources`` and erased before its first write, so
    no version ever contains the deleted ids. Like any write, erasing an existing table leaves the
    previous version's files in place. The audit record lists them under ``to_purge`` for the caller
    to delete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sources: Callable[[str], DataFrame]
    ):
        names = (ORDERS, *HISTORIES)
        self.tables = {
            name: Table(spark, f"{folder}/{name}", INPUT_SCHEMAS[name])
            for name in names
        }
        self.audit = VersionLog(spark, f"{folder}/reports/erasure")
        self._counts = Table(spark, f"{folder}/erasure_counts", ERASURE_COUNTS)
        self._sources = sources

    def erase_deleted(self, members: DataFrame) -> DataFrame:
        """Erase accounts found in a history table but not in ``members``, and return audit counts.

        The deleted ids are never stored. Orders are erased first, so that a restarted run can still
        derive the pending ids from the history tables. The counts of rows to erase are saved up
        front, and the counts of remaining rows are added at the end.
        """
        run_id = str(self.audit.newest().get("version", 0) + 1)
        with RollingCheckpoint() as checkpoint:
            deleted_ids = checkpoint.advance(self._deleted_accounts(members))
            mark = _make_deletion_marker(deleted_ids)
            if run_id not in self._counts.parts:
                count_dfs = (
                    _count_marked(name, mark(self._read(name))) for name in self.tables
                )
                self._counts.put(
                    reduce(DataFrame.union, count_dfs).to(ERASURE_COUNTS), run_id
                )
            for name, table in self.tables.items():
                if not table.version or _has_marked_rows(mark(table.read())):
                    table.replace(_erase(name, mark(self._read(name))))
                    if _has_marked_rows(mark(table.read())):
                        raise ErasureIncomplete(f"{name} still holds a deleted account")
        self._counts.put(self._with_what_is_left(self._counts.read([run_id])), run_id)
        counts = self._counts.read([run_id])
        erased_by_table = dict(counts.groupBy("table_name").sum("n_erased").collect())
        paths_to_purge = [
            path for table in self.tables.values() for path in table.unused_paths()
        ]
        self.audit.add({"rows_erased": erased_by_table, "to_purge": paths_to_purge})
        return counts

    def _read(self, name: str) -> DataFrame:
        return (
            self.tables[name].read()
            if self.tables[name].version
            else self._sources(name)
        )

    def _deleted_accounts(self, members: DataFrame) -> DataFrame:
        snapshots, log = (self._read(name).select("member_id") for name in HISTORIES)
        return (
            snapshots.union(log)
            .dropna()
            .distinct()
            .subtract(members.select("member_id"))
        )

    def _with_what_is_left(self, erased_counts: DataFrame) -> DataFrame:
        count_dfs = (
            _count_remaining(name, table.read()) for name, table in self.tables.items()
        )
        remaining = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs
        )
        join_keys = ["table_name", "day"]
        joined = erased_counts.select(*join_keys, "n_erased").join(
            remaining, join_keys, "left"
        )
        return joined.fillna(0, ["n_rows", "n_members"])


def _make_deletion_marker(deleted_ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds an ``is_deleted`` flag to any DataFrame with a ``member_id``."""
    (size_bytes,) = deleted_ids.agg(
        F.sum(F.octet_length("member_id") + _BYTES_PER_ENTRY)
    ).first()
    lookup = deleted_ids.withColumn("is_deleted", F.lit(True))

    def mark_deleted(rows: DataFrame) -> DataFrame:
        if (size_bytes or 0) <= MOST_BROADCAST_BYTES:
            joined = rows.join(F.broadcast(lookup), "member_id", "left")
        else:
            joined = lookup_join(rows, lookup, "member_id")
        return joined.fillna({"is_deleted": False})

    return mark_deleted


def _has_marked_rows(marked: DataFrame) -> bool:
    return marked.filter("is_deleted").count() > 0


def _erase(name: str, marked: DataFrame) -> DataFrame:
    is_retained = ~F.col("is_deleted")
    if name != ORDERS:
        return marked.filter(is_retained)
    return marked.withColumns(
        {c: F.when(is_retained, F.col(c)) for c in ("member_id", "consumer_id")}
    )


def _aggregate_by_day(
    name: str, rows: DataFrame, totals: Mapping[str, Column]
) -> DataFrame:
    day = F.to_date("loaded_at").cast(STRING) if name == ORDERS else F.col("created_on")
    aggregated = rows.groupBy(day.alias("day")).agg(
        *(expr.alias(c) for c, expr in totals.items())
    )
    return aggregated.select(F.lit(name).alias("table_name"), "*")


def _count_marked(name: str, marked: DataFrame) -> DataFrame:
    return _aggregate_by_day(name, marked, {"n_erased": F.count_if("is_deleted")})


def _count_remaining(name: str, rows: DataFrame) -> DataFrame:
    totals = {"n_rows": F.count("*"), "n_members": F.count_distinct("member_id")}
    if name == ORDERS:
        totals |= {
            "n_consumers": F.count_distinct("consumer_id"),
            "amount": sum_amounts("amount"),
        }
    return _aggregate_by_day(name, rows, totals)
