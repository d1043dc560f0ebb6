"""Parallel validation and parsing of a single CSV file of any size.

Spark splits the file into byte ranges at line feeds. A quoted line feed does not end a record, and
a task cannot tell from its range alone whether it starts inside quotes. The first pass therefore
computes each range's final quote state and record count for both possible initial states. The
driver chains these summaries to resolve the actual initial state of every range, so that later
passes can assign each line to its record without a shuffle.

Uses the same CSV dialect as :mod:`clientele.sources.snapshot_files`.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clientele.runtime import create_literal_df
from clientele.schemas import BOOLEAN, LONG, SNAPSHOT_SCHEMA, STRING, struct
from clientele.sources.folders import Folder, escape_glob
from clientele.sources.snapshot_files import QUOTED_FIELD, unquote

MAX_BYTES_PER_TASK = 64 * 2**20
VALIDATED_FILES_SCHEMA = struct(file_name=STRING, content=STRING, reason=STRING)
FILE_RECORDS_SCHEMA = struct(struct(file_name=STRING), SNAPSHOT_SCHEMA)

# Text after a closing quote makes the record malformed, but does not open a new quoted field.
_LOOSE_FIELD = rf'(?>{QUOTED_FIELD}|(?!"))[^,]*+'
_ENDS_IN_QUOTES = rf'\A(?:{_LOOSE_FIELD},)*+"(?:[^"]++|"")*+\z'
_FIELD = rf'(?>{QUOTED_FIELD}|(?!")[^,]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf"\G({_FIELD}),"

_QUOTE_STATE_COLUMNS = ("byte_range", "opens", "stays_open", "is_blank")
_RANGE_SUMMARY_SCHEMA = (
    "byte_range long, lines long, ends_open array<boolean>, records array<long>"
)


class MalformedRecord(NamedTuple):
    """The first malformed record of a file. The header is record 0, and data records start at 1."""

    record_no: int
    reason: str
    first_line: str


class _ParserState(NamedTuple):
    """Parser state before a line: whether a quote is open, and the line and record counts."""

    in_quotes: bool = False
    lines: int = 0
    records: int = 0


class LargeCsvFile:
    """A CSV file with a header and string ``columns``. Each line and record must fit in memory."""

    def __init__(self, spark: SparkSession, path: str, columns: list[str]):
        self._columns = columns
        self._lines = _read_lines_with_quote_states(spark, path)
        self._starts, self._end = _resolve_range_states(self._lines)
        # The text reader does not report whether the last line ended in CRLF or a bare CR.
        parent, _, name = path.rpartition("/")
        self._ends_in_return = Folder(spark, parent or ".").last_byte(name) == b"\r"

    def first_fault(self) -> MalformedRecord | None:
        """Validate all records and return the first malformed one, if any.

        Lines are never concatenated, so an unclosed quote cannot accumulate text in memory.
        """
        in_quotes = F.col("in_quotes")
        ends_open = F.col("ends_open")
        record_no = F.col("record_no")
        text = F.col("text")
        is_unclosed = ends_open & (F.col("line_no") == self._end.lines - 1)
        lines = self._placed_lines().select(
            record_no,
            (in_quotes | ends_open).alias("is_part"),
            (is_unclosed | (text.contains('"') & ~text.rlike(_WELL_QUOTED))).alias(
                "misquoted"
            ),
            (F.size("fields") - in_quotes.cast("int")).alias("n_fields"),
            F.when(~in_quotes, F.col("line")).alias("first_line"),
        )
        count_mismatch = (record_no > 0) & (F.col("n_fields") != len(self._columns))
        candidates = lines.filter(
            F.col("is_part") | F.col("misquoted") | count_mismatch
        )
        records = candidates.groupBy(record_no).agg(
            F.max("misquoted").alias("misquoted"),
            F.sum("n_fields").alias("n_fields"),
            F.max("first_line").alias("first_line"),
        )
        reason = F.when(F.col("misquoted"), "unclosed_quote").when(
            count_mismatch, "field_count"
        )
        malformed = records.select(
            record_no, reason.alias("reason"), "first_line"
        ).dropna()
        first = malformed.orderBy(record_no).first()
        return first and MalformedRecord(*first)

    def records(self) -> DataFrame:
        """Return ``record_no`` and the columns of each data record. The file must be valid.

        Only the lines of multiline records are shuffled.
        """
        lines = self._placed_lines().filter(F.col("record_no") > 0)
        is_multiline = F.col("in_quotes") | F.col("ends_open")
        ordered = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
        multiline = (
            lines.filter(is_multiline)
            .groupBy("record_no")
            .agg(F.array_join(ordered, "\n"))
        )
        records = (
            lines.filter(~is_multiline).select("record_no", "text").union(multiline)
        )
        values = (
            unquote(F.col("fields")[i]).alias(name)
            for i, name in enumerate(self._columns)
        )
        return _with_fields(records).select("record_no", *values)

    def _placed_lines(self) -> DataFrame:
        """Assign lines to records, dropping unquoted blank lines and the CR of CRLF terminators.

        ``text`` is the line with quotes added so that it can be parsed on its own, and ``fields``
        holds its fields.
        """
        start_states = self._starts
        bare_cr_line = self._end.lines - 1 if self._ends_in_return else -1

        def assign_positions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            states = {}
            for byte_range, lines in _split_batches_by_range(batches):
                state = states.get(byte_range, start_states[byte_range])
                positions, states[byte_range] = _advance_parser_state(
                    lines, state, bare_cr_line
                )
                yield pa.record_batch({"line": lines["line"], **positions})

        schema = struct(
            self._lines.select("line").schema,
            in_quotes=BOOLEAN,
            ends_open=BOOLEAN,
            line_no=LONG,
            record_no=LONG,
        )
        line = F.col("line")
        in_quotes = F.col("in_quotes")
        ends_open = F.col("ends_open")
        ends_in_crlf = (
            line.endswith("\r") & ~ends_open & (F.col("line_no") != bare_cr_line)
        )
        trimmed = F.when(ends_in_crlf, F.left(line, F.length(line) - 1)).otherwise(line)
        numbered = self._lines.mapInArrow(assign_positions, schema).withColumn(
            "line", trimmed
        )
        text = F.concat_ws("", F.when(in_quotes, '"'), line, F.when(ends_open, '"'))
        return _with_fields(
            numbered.filter(in_quotes | (line != "")).withColumn("text", text)
        )


def validate_large_exports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the snapshot exports listed by ``file_name, path``, each across multiple tasks.

    Files are processed sequentially. Returns all files with their rejection ``reason``, if any, and
    the records of the accepted files. File contents are not copied, so ``content`` is null.
    """
    spark, results = files.sparkSession, []
    accepted = create_literal_df(spark, [], FILE_RECORDS_SCHEMA)
    for name, path in files.select("file_name", "path").collect():
        file = LargeCsvFile(spark, path, SNAPSHOT_SCHEMA.names)
        error = file.first_fault()
        results.append((name, None, error and error.reason))
        if not error:
            accepted = accepted.union(
                file.records().select(F.lit(name), *SNAPSHOT_SCHEMA.names)
            )
    return create_literal_df(spark, results, VALIDATED_FILES_SCHEMA), accepted


def _read_lines_with_quote_states(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its byte range and its final quote state for both initial states."""
    lines = spark.read.text(escape_glob(path), lineSep="\n")
    line = F.col("value")
    has_quotes = line.contains('"')
    return lines.select(
        F.make_valid_utf8(line).alias("line"),
        lines.metadataColumn("_metadata")["file_block_start"].alias("byte_range"),
        (has_quotes & line.rlike(_ENDS_IN_QUOTES)).alias("opens"),
        (~has_quotes | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES)).alias(
            "stays_open"
        ),
        line.isin("", "\r").alias("is_blank"),
    )


def _resolve_range_states(
    lines: DataFrame,
) -> tuple[dict[int, _ParserState], _ParserState]:
    """Return the parser state at the start of each range and at EOF. Collects one row per task."""

    def summarize_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_states = {}
        for byte_range, batch in _split_batches_by_range(batches):
            states = range_states.get(
                byte_range, (_ParserState(False), _ParserState(True))
            )
            range_states[byte_range] = [
                _advance_parser_state(batch, start)[1] for start in states
            ]
        for byte_range, states in range_states.items():
            ends_open, (count, _), records = zip(*states)
            summary = Row(
                byte_range=byte_range, lines=count, ends_open=ends_open, records=records
            )
            yield pa.RecordBatch.from_pylist([summary.asDict()])

    start_states, state = {}, _ParserState()
    summaries = (
        lines.select(*_QUOTE_STATE_COLUMNS)
        .mapInArrow(summarize_ranges, _RANGE_SUMMARY_SCHEMA)
        .collect()
    )
    for byte_range, count, ends_open, records in sorted(summaries):
        start_states[byte_range], in_quotes = state, state.in_quotes
        state = _ParserState(
            ends_open[in_quotes],
            state.lines + count,
            state.records + records[in_quotes],
        )
    return start_states, state


def _split_batches_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        ranges = batch["byte_range"].to_numpy()
        bounds = [*np.flatnonzero(np.diff(ranges, prepend=-1)), len(ranges)]
        yield from (
            (int(ranges[start]), batch[start:end])
            for start, end in zip(bounds, bounds[1:])
        )


def _advance_parser_state(
    lines: pa.RecordBatch, state: _ParserState, bare_cr_line: int = -1
) -> tuple[dict[str, np.ndarray], _ParserState]:
    """Return the positions and quote states of consecutive lines, and the next parser state.

    Each line resets the quote state to a fixed value, preserves it or toggles it. The current state
    is therefore the value at the last reset, inverted once for each toggling line since then.
    """
    opens, stays_open, is_blank = (
        lines[name].to_numpy(False) for name in _QUOTE_STATE_COLUMNS[1:]
    )
    toggles = np.concatenate([[state.in_quotes], opens])
    resets = np.concatenate([[True], opens == stays_open])
    last_reset = np.maximum.accumulate(np.arange(len(toggles)) * resets)
    toggle_counts = np.cumsum(toggles)
    is_open = (toggle_counts - (toggle_counts - toggles)[last_reset]) % 2 == 1

    line_no = state.lines + np.arange(len(lines))
    n_records = state.records + np.cumsum(
        ~is_open[:-1] & (~is_blank | (line_no == bare_cr_line))
    )
    positions = {
        "in_quotes": is_open[:-1],
        "ends_open": is_open[1:],
        "line_no": line_no,
        "record_no": n_records - 1,
    }
    return positions, _ParserState(
        bool(is_open[-1]), state.lines + len(lines), int(n_records[-1])
    )


def _with_fields(df: DataFrame) -> DataFrame:
    text = F.col("text")
    regex_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_NEXT_FIELD), 1
    )
    fields = F.when(text.contains('"'), regex_fields).otherwise(F.split(text, ","))
    return df.withColumn("fields", fields)
