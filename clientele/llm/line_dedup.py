"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. Hash each line. A window is the shortest run starting or ending at a line that is long enough to
   remove. Its minimum hash is a fingerprint, so two copies of such a run always share one.
2. Join each occurrence of a fingerprint to its first occurrence and extend the match both ways.
3. If the match does not cover a window, another occurrence may match further. These occurrences are
   matched by grouping on their neighbouring lines, which avoids pairwise comparison.
4. Merge overlapping matches into complete runs and remove them.

A match is only extended to the boundary of its fingerprint's windows, because the next fingerprint
covers what follows. Each occurrence therefore carries just a few hashes, and comparing lines never
requires fetching the document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.documents import join_findings, select_keyed_texts, sanitize_text
from clientele.llm.spans import indices, let, merge_spans
from clientele.operators.joins import lookup_join
from clientele.runtime import materialize

_DOCUMENT_KEY = ("doc_id", "text_key")
_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_WHITESPACE_PATTERN = f"[{_WHITESPACE_CHARS}]+"


@dataclass(frozen=True)
class WinnowingConfig:
    """A repeated run is removed if it has at least ``min_lines`` lines or ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self):
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("min_lines and min_words must be at least 1")


def find_repeated_runs(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return the runs to remove as ``doc_id, text_key, start, end``, indexed by non-blank line.

    A line is removed if and only if it is in a sufficiently long run of whole lines that also occurs
    earlier: under a smaller ``doc_id``, or earlier in the same text. Lines are trimmed before
    comparison, and blank lines are skipped.

    Duplicate rows count as one document. Different texts with the same id are ordered by hash. Rows
    with a null id or text are ignored.
    """
    keyed_docs = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    fingerprints = let(
        _non_blank_lines(), lambda lines: _select_fingerprints(lines, config)
    )
    occurrences = materialize(keyed_docs.select(*_DOCUMENT_KEY, F.inline(fingerprints)))

    duplicates = _drop_first_occurrences(occurrences, "fingerprint", "before", "after")
    match_lengths = {
        "left": _common_prefix_length(F.col("before"), F.col("earliest.before")),
        "right": _common_prefix_length(F.col("after"), F.col("earliest.after")),
    }
    matches = materialize(duplicates.withColumns(match_lengths).drop("earliest"))
    left, right = F.col("left"), F.col("right")
    unmatched_windows = F.filter(
        "windows", lambda w: (w["left"] > left) | (w["right"] > right)
    )
    direct_matches = matches.filter(F.size(unmatched_windows) < F.size("windows"))

    window_hashes = F.concat(
        F.reverse(F.slice("before", 1, left)),
        F.array("fingerprint"),
        F.slice("after", 1, right),
    )
    windows = matches.select(*occurrences.columns, F.inline(unmatched_windows))
    windows = windows.select(
        *_DOCUMENT_KEY, "line", left, right, window_hashes.alias("content")
    )
    indirect_matches = _drop_first_occurrences(materialize(windows), "content")

    span = (F.col("line") - left).alias("start"), (F.col("line") + right + 1).alias(
        "end"
    )
    direct_matches, indirect_matches = (
        df.select(*_DOCUMENT_KEY, *span) for df in (direct_matches, indirect_matches)
    )
    return merge_spans(direct_matches.unionByName(indirect_matches), _DOCUMENT_KEY)


def remove_repeated_runs(
    docs: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    runs_column: str | None = None,
    length_column: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from ``text``, including inner blank lines.

    All other columns are preserved regardless of their names. Long texts are searched in full, and
    texts with no repeated runs are unchanged, including null and empty ones. ``runs_column`` names
    an output column for the removed runs. ``length_column`` names an existing text length column to
    update when the text changes. With ``drop_emptied``, rows reduced to whitespace are dropped. An
    empty corpus returns no rows.
    """
    joined, findings_column = join_findings(
        docs, materialize(find_repeated_runs(docs, config))
    )
    runs = F.col(findings_column)
    if drop_emptied:
        full_span = F.struct(
            F.lit(0).alias("start"), F.size(_non_blank_lines()).alias("end")
        )
        joined = joined.filter(
            F.when(F.size(runs) == 1, runs[0] != full_span).otherwise(True)
        )
    deduped_text = let(
        F.split(sanitize_text(), "\n"), lambda lines: _remove_line_ranges(lines, runs)
    )
    cleaned = joined.withColumn(
        "text", F.when(F.size(runs) > 0, deduped_text).otherwise(F.col("text"))
    )
    if length_column:
        length = F.when(F.size(runs) > 0, F.length("text")).otherwise(
            F.col(length_column)
        )
        cleaned = cleaned.withColumn(length_column, length)
    return (cleaned.withColumn(runs_column, runs) if runs_column else cleaned).drop(
        findings_column
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE_CHARS))


def _non_blank_lines() -> Column:
    return F.array_remove(F.transform(F.split(sanitize_text(), "\n"), _trim_line), "")


def _select_fingerprints(lines: Column, config: WinnowingConfig) -> Column:
    """Select the lines with a window's minimum hash, with their neighbours' hashes, nearest first.

    ``windows`` holds the ``left`` and ``right`` extent of each window that selected the line.
    """
    context_lines = config.min_lines - 1

    def build_fingerprints(hashes: Column, windows: Column) -> Column:
        def build_entry(line: Column) -> Column:
            num_before = F.least(line, F.lit(context_lines))
            nearby_windows = F.slice(
                windows,
                2 * (line - num_before) + 1,
                2 * (num_before + 1 + context_lines),
            )
            line_windows = F.array_distinct(
                F.filter(nearby_windows, lambda window: window["line"] == line)
            )
            return F.struct(
                hashes[line].alias("fingerprint"),
                line.alias("line"),
                F.reverse(F.slice(hashes, line - num_before + 1, num_before)).alias(
                    "before"
                ),
                F.slice(hashes, line + 2, context_lines).alias("after"),
                line_windows["extent"].alias("windows"),
            )

        return F.transform(
            F.array_distinct(F.array_compact(windows["line"])), build_entry
        )

    def winnow(hashes: Column) -> Column:
        word_counts = F.transform(
            lines,
            lambda line: F.size(F.split(line, _WHITESPACE_PATTERN, config.min_words)),
        )
        windows = let(word_counts, lambda counts: _windows(hashes, counts, config))
        return let(windows, lambda minima: build_fingerprints(hashes, minima))

    return let(F.transform(lines, lambda line: F.xxhash64(line)), winnow)


def _windows(hashes: Column, word_counts: Column, config: WinnowingConfig) -> Column:
    """Return the leftmost minima of the windows starting and ending at each line (null if none)."""

    def build_window(line: Column, backwards: bool) -> Column:
        def start_index(size: Column) -> Column:
            return line - size + 1 if backwards else line

        def is_long_enough(size: Column) -> Column:
            total_words = F.aggregate(
                F.slice(word_counts, start_index(size) + 1, size),
                F.lit(0),
                lambda acc, x: acc + x,
            )
            in_bounds = start_index(size).between(0, F.size(hashes) - size)
            return F.when(
                in_bounds,
                (size == config.min_lines) | (total_words >= config.min_words),
            )

        def locate_minimum(size: Column) -> Column:
            window_hashes = F.slice(hashes, start_index(size) + 1, size)
            left = (
                F.array_position(window_hashes, F.array_min(window_hashes)).cast("int")
                - 1
            )
            extent = F.struct(left.alias("left"), (size - left - 1).alias("right"))
            return F.struct(
                (start_index(size) + left).alias("line"), extent.alias("extent")
            )

        valid_sizes = F.filter(
            F.sequence(F.lit(1), F.lit(config.min_lines)), is_long_enough
        )
        return let(F.array_min(valid_sizes), locate_minimum)

    window_pairs = F.transform(
        indices(F.size(hashes)),
        lambda i: F.array(build_window(i, False), build_window(i, True)),
    )
    return F.flatten(window_pairs)


def _drop_first_occurrences(
    occurrences: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Drop the first occurrence of each key and attach it to the remaining rows as ``earliest``."""
    position = F.struct(*_DOCUMENT_KEY, "line", *extra_columns)
    key_stats = occurrences.groupBy(key).agg(
        F.min(position).alias("earliest"), F.count("*").alias("uses")
    )
    duplicate_keys = materialize(key_stats.filter(F.col("uses") > 1).drop("uses"))
    return lookup_join(occurrences, duplicate_keys, key).filter(
        position > F.col("earliest")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _remove_line_ranges(lines: Column, runs: Column) -> Column:
    """Remove the lines covered by ``runs`` and join the rest with newlines."""

    def join_remaining_lines(non_blank_indices: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs, lambda run: non_blank_indices[run["end"] - 1] + 1), 0
        )
        ends = F.array_append(
            F.transform(runs, lambda run: non_blank_indices[run["start"]]),
            F.size(lines),
        )
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    return let(
        F.filter(indices(F.size(lines)), lambda i: _trim_line(lines[i]) != ""),
        join_remaining_lines,
    )
