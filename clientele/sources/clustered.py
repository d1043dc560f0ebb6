"""Tables for streaming appends and lookups whose cost scales with the incoming batch size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientele.operators.joins import prefilter_by_join_keys
from clientele.operators.ranking import get_first_per_key
from clientele.schemas import LONG, struct
from clientele.sources.tables import Table

ROWS_PER_PART = 250_000
LAYERS_PER_COMPACTION = 4


class _Layer(NamedTuple):
    """Metadata for one write.

    Its clustering keys range from ``low`` to ``high``, and ``place >> shift`` gives the partition.
    """

    turn: int
    rows: int
    low: int
    high: int
    shift: int

    def part(self, place: Column) -> Column:
        return F.concat_ws("_", F.lit(self.turn), F.shiftright(place, self.shift))


class ClusteredTable:
    """A table range-partitioned by an integer clustering key, ``place``.

    Batches are appended as layers in ascending order of batch ID (``turn``). ``near`` reads only
    the partitions whose range contains an incoming key. The latest layers are compacted once their
    combined size reaches that of the oldest among them, so small batches never rewrite a large
    layer and the layer count stays low. ``reduce`` may drop superseded rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        place: Column,
        reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.table = Table(spark, path, schema)
        self._place = F.coalesce(place.cast(LONG), F.lit(0))
        self._reduce = reduce

    @property
    def turns(self) -> list[int]:
        """The last batch ID in each layer, oldest first."""
        return [layer.turn for layer in self._layers()]

    @property
    def last_turn(self) -> int:
        """The ID of the last batch written, or -1 if there is none."""
        return max(self.turns, default=-1)

    def read(self, since_turn: int = 0) -> DataFrame:
        """Read batches from ``since_turn`` onward. Compacted layers may include earlier ones."""
        return self.table.read(
            self._parts([turn for turn in self.turns if turn >= since_turn])
        )

    def near(self, arrived: DataFrame, without_turn: int | None = None) -> DataFrame:
        """Return a superset of the rows that share a clustering key with a row in ``arrived``.

        ``without_turn`` excludes the output of an interrupted attempt at the current batch.
        """
        layers = [
            layer
            for layer in self._layers()
            if layer.rows and layer.turn != without_turn
        ]
        if not layers:
            return self.table.read([])
        partition_exprs = (
            F.when(self._place.between(x.low, x.high), x.part(self._place))
            for x in layers
        )
        matched_partitions = (
            arrived.select(F.explode(F.array(*partition_exprs))).distinct().collect()
        )
        return self.table.read(part for (part,) in matched_partitions)

    def append(self, rows: DataFrame, turn: int, **notes) -> None:
        """Append ``rows``, which is evaluated twice. Retrying the last batch overwrites it."""
        if turn < self.last_turn:
            raise ValueError(f"turn {turn} comes after turn {self.last_turn}")
        if turn > self.last_turn:
            self._fold()
        self._write(rows, self._measure(rows, turn), [turn], notes)

    def _layers(self) -> list[_Layer]:
        return [_Layer(*layer) for layer in self.table.notes.get("layers", [])]

    def _parts(self, batch_ids: Sequence[int]) -> list[str]:
        return [
            part
            for part in self.table.parts
            if int(part.partition("_")[0]) in batch_ids
        ]

    def _measure(self, rows: DataFrame, turn: int) -> _Layer:
        row_count, min_key, max_key = rows.agg(
            F.count("*"), F.min(self._place), F.max(self._place)
        ).first()
        if row_count <= ROWS_PER_PART:
            return _Layer(turn, row_count, min_key or 0, max_key or 0, shift=63)
        range_width = max((max_key - min_key) * ROWS_PER_PART // row_count, 1)
        return _Layer(
            turn, row_count, min_key, max_key, shift=range_width.bit_length() - 1
        )

    def _write(
        self, rows: DataFrame, layer: _Layer, instead_of: Sequence[int], notes: dict
    ) -> None:
        rows = rows.withColumn("_part", layer.part(self._place)).hint(
            "rebalance", "_part"
        )
        layers = [
            *(
                existing
                for existing in self._layers()
                if existing.turn not in instead_of
            ),
            layer,
        ]
        replaced_partitions = self._parts(instead_of)
        self.table.put(
            rows,
            layer.part(self._place),
            instead_of=replaced_partitions,
            layers=layers,
            **notes,
        )

    def _fold(self) -> None:
        layers = self._layers()
        while layers and layers[0].rows > sum(layer.rows for layer in layers[1:]):
            del layers[0]
        if len(layers) >= LAYERS_PER_COMPACTION:
            df = self.read(since_turn=layers[0].turn)
            batch_ids = [layer.turn for layer in layers]
            self._write(
                self._reduce(df), self._measure(df, batch_ids[-1]), batch_ids, {}
            )


class KeyedTable:
    """A merge-on-read table: upserts write only their own rows and reads return the latest per key.

    Rows are clustered by the hash of their key unless a clustering key, ``place``, is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *key: str,
        place: Column | None = None,
    ):
        self._columns, self._key = schema.names, list(key)
        place = F.shiftrightunsigned(F.xxhash64(*key), 1) if place is None else place
        self._rows = ClusteredTable(
            spark, path, struct(schema, revision=LONG), place, self._newest
        )
        self.table = self._rows.table

    def read(self) -> DataFrame:
        return self._newest(self._rows.read()).drop("revision")

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``wanted``, which is evaluated more than once."""
        stored_df = self._rows.near(wanted)
        keys_df = wanted.select(*self._key)
        if self.table.parts:
            stored_df = prefilter_by_join_keys(stored_df, keys_df, self._key).join(
                keys_df.distinct(), self._key, "semi"
            )
        return self._newest(stored_df).select(*self._columns)

    def upsert(self, rows: DataFrame, **notes) -> None:
        """Insert or replace ``rows``, which must have unique keys and is evaluated twice."""
        revision = self._rows.last_turn + 1
        versioned_df = rows.withColumn("revision", F.lit(revision).cast(LONG))
        self._rows.append(versioned_df, revision, **notes)

    def _newest(self, rows: DataFrame) -> DataFrame:
        has_multiple_layers = len(self._rows.turns) > 1
        return (
            get_first_per_key(rows, self._key, [F.desc("revision")])
            if has_multiple_layers
            else rows
        )
