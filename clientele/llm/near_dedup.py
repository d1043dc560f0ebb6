"""Near-duplicate detection using Circulant MinHash, LSH banding and exact Jaccard verification.

Only the connected components matter, so no bucket is ever expanded into all of its pairs:

1. Collapse documents with identical shingle sets into one representative.
2. In each LSH bucket, verify every member against the most central one.
3. A bucket is resolved once all its members are connected. Search the members of the other buckets
   for edges between components using prefix filtering, which is exact (Xiao et al., 2008). It uses
   only a document's rarest shingles, so shared boilerplate produces no candidates.
4. One edge is enough to merge two components. So while components are merging quickly, each
   document probes only a subset of the others and verifies just its best candidate. Each such
   iteration takes linear work. All candidates are then generated and verified only between the
   remaining components.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.components import connected_components
from clientele.llm.documents import (
    with_join_hint,
    join_findings,
    select_keyed_texts,
    configure_arrow_batch_size,
    select_texts,
)
from clientele.llm.shingles import (
    SIGNATURE_PARITY_WORDS,
    compute_band_hashes,
    compute_circulant_minhash,
    parity_bits,
    build_shingle_sets,
)
from clientele.llm.words import split_batches
from clientele.operators.joins import lookup_join
from clientele.runtime import materialize

_POSTING_COLUMNS = "doc_id", "root", "size", "room", "parity"
_POSTINGS_PER_SLICE = 256
# Keep iterating while more than this fraction of the probing documents find a match. Once they can
# probe every slice, the fraction applies to all searched documents instead.
_FAST_PROGRESS_FRACTION = 0.1


@dataclass(frozen=True)
class NearDedupConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    With 32 ``bands`` of 4 ``rows``, the LSH false negative rate is 5 in a million for a pair at
    exactly 75% similarity, and a hundred times lower at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be at least 1, and percent between 1 and 100")


def mark_near_duplicates(
    docs: DataFrame, near: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id, text_key, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A
    text that is null or has no words matches nothing. A row with a null id also matches nothing; it
    is kept and has no component. Rows that share an id count as one document, with the edges of all
    their texts. An empty corpus returns no rows. Long texts are not truncated, and other columns
    are ignored regardless of their names.
    """
    configure_arrow_batch_size(docs.sparkSession)
    schema = "doc_id long, text_key long, n_shingles long, set_key binary, buckets array<long>"
    sketches = materialize(
        select_keyed_texts(docs).mapInArrow(
            functools.partial(_sketch_batches, near=near), schema
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sketches = materialize(
        valid_sketches.groupBy("set_key", "buckets").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    representatives = distinct_sketches.filter("copies > 1").select(
        "set_key", F.col("doc_id").alias("root")
    )
    exact_matches = lookup_join(
        valid_sketches.select("set_key", "doc_id"),
        materialize(representatives),
        "set_key",
    )

    edges = (
        exact_matches.filter("doc_id != root")
        .drop("set_key")
        .union(_find_duplicate_edges(docs, distinct_sketches, near))
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, near: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated, keeping the one whose JSON representation sorts
    first. All rows with a null id are kept.
    """
    marked = mark_near_duplicates(docs, near).filter("doc_id IS NOT NULL")
    row_counts = marked.groupBy("doc_id", "text_key", "kept").count()
    duplicates = materialize(row_counts.filter("NOT kept OR count > 1").drop("count"))
    joined, findings_column = join_findings(docs, duplicates)
    unique_docs = joined.filter(F.size(findings_column) == 0).drop(findings_column)
    if duplicates.filter("kept").isEmpty():
        return unique_docs
    return unique_docs.union(
        _deduplicate_rows(
            joined.filter(F.get(findings_column, 0)["kept"]).drop(findings_column)
        )
    )


def _deduplicate_rows(duplicates: DataFrame) -> DataFrame:
    rows = duplicates.select(F.struct("*").alias("row"))
    first_row = F.min_by("row", F.to_json("row")).alias("row")
    return rows.groupBy("row.doc_id", "row.text").agg(first_row).select("row.*")


def _find_duplicate_edges(
    docs: DataFrame, distinct_sketches: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Return id pairs that give the distinct sets the same components as all their edges would."""
    members = _find_shared_buckets(distinct_sketches)
    shingle_sets = _build_shingle_sets(
        docs, materialize(members.select("doc_id").distinct()), near
    )
    components = connected_components(
        _verify_pairs(_build_star_pairs(members), shingle_sets, near)
    )

    # A bucket of two has only one pair, which has already been verified.
    large_buckets = members.filter("size > 2")
    spans_components = (F.min("root") < F.max("root")).alias("divided")
    unresolved_buckets = (
        _grouped(large_buckets, components)
        .groupBy("bucket")
        .agg(spans_components)
        .filter("divided")
    )
    unresolved_members = lookup_join(
        large_buckets, materialize(unresolved_buckets), "bucket"
    ).filter("divided")
    unresolved_sets = materialize(
        shingle_sets.join(unresolved_members.select("doc_id").distinct(), "doc_id")
    )
    return _add_cross_group_edges(components, unresolved_sets, near)


def _add_cross_group_edges(
    components: DataFrame, shingle_sets: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Add enough edges to ``components`` to connect every matching pair in ``shingle_sets``."""
    if not (num_sets := shingle_sets.count()):
        return components
    prefixes = _compute_prefixes(shingle_sets, near)
    best_candidate = F.min_by("doc_id", F.struct("unlikeness", "doc_id")).alias(
        "doc_id"
    )
    probe_id = F.when(~F.col("is_main"), F.col("doc_id"))
    stats_exprs = (
        F.count("*"),
        F.count(probe_id),
        F.count_distinct(probe_id),
        F.max("slices"),
    )
    for iteration in itertools.count():
        postings = _find_cross_group_postings(
            materialize(_grouped(prefixes, components)), shingle_sets
        )
        num_rows, num_probe_rows, num_probe_docs, max_slices = postings.agg(
            *stats_exprs
        ).first()
        if not num_probe_docs:
            return components
        # With fewer probing documents left, each can probe more slices at the same total cost.
        slice_limit = num_rows // num_probe_rows
        pairs = _find_prefix_candidates(
            postings, _build_probes(postings, slice_limit, iteration), near
        )
        edges = materialize(
            _verify_pairs(
                pairs.groupBy("other_id").agg(best_candidate), shingle_sets, near
            )
        )
        if edges.count() <= _FAST_PROGRESS_FRACTION * (
            num_probe_docs if slice_limit < max_slices else num_sets
        ):
            pairs = _find_prefix_candidates(
                postings, _build_probes(postings, max_slices, iteration), near
            )
            return components.union(_verify_pairs(pairs, shingle_sets, near))
        components = connected_components(components.union(edges))


def _grouped(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _find_shared_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, size`` for the buckets with more than one member."""
    entries = distinct_sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(lookup_join(entries, sizes, "bucket").filter("size IS NOT NULL"))


def _build_star_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre, whose total bucket size over all bands is largest."""
    centrality = F.sum("size").over(Window.partitionBy("doc_id")).alias("company")
    centre = F.max_by("doc_id", F.struct("company", F.bitwise_not("doc_id"))).alias(
        "other_id"
    )
    centres = materialize(members.select("*", centrality).groupBy("bucket").agg(centre))
    return lookup_join(members, centres, "bucket").filter("doc_id != other_id")


def _find_cross_group_postings(
    prefixes: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return the postings of the shingles that could connect different components.

    ``slices`` is the number of slices in a shingle's posting list, and ``is_main`` marks the
    postings from the component with the most entries in that list.
    """
    component_stats = prefixes.groupBy("shingle", "root").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("room").alias("room"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("groups"),
        F.max_by("root", F.struct("holders", "root")).alias("main_root"),
        F.ceil(F.sum("holders") / _POSTINGS_PER_SLICE).alias("slices"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
    )
    candidates = lookup_join(
        prefixes, materialize(shingle_stats.filter("groups > 1")), "shingle"
    )
    candidates = candidates.filter("least_size <= room AND size <= most_room")
    postings = candidates.join(
        shingle_sets.select("set_key", "doc_id", "parity"), ["set_key", "doc_id"]
    )
    is_main = (F.col("root") == F.col("main_root")).alias("is_main")
    return materialize(postings.select("shingle", "slices", is_main, *_POSTING_COLUMNS))


def _build_probes(postings: DataFrame, slice_limit: int, iteration: int) -> DataFrame:
    """Replicate each posting outside the main component across up to ``slice_limit`` slices.

    The chosen slices vary by shingle and iteration, so that a document finds new candidates.
    """
    num_slices = F.col("slices")
    step = F.explode(F.sequence(F.lit(1), F.least(num_slices, F.lit(slice_limit))))
    start_slice = F.pmod(F.xxhash64("doc_id", "shingle", F.lit(iteration)), num_slices)
    target_slice = ((start_slice + F.col("step")) % num_slices).alias("slice")
    probes = postings.filter("NOT is_main").withColumn("step", step)
    return probes.select(
        "shingle", target_slice, F.struct(*_POSTING_COLUMNS).alias("other")
    )


def _find_prefix_candidates(
    postings: DataFrame, probes: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Join probes to other components' postings to get candidate ``doc_id, other_id, unlikeness``.

    Postings in the main component generate no probes, so they are never paired with each other.
    """
    salted_postings = postings.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), F.col("slices"))
    )
    other = F.col("other")
    xor_words = (
        F.col("parity")[i].bitwiseXOR(other["parity"][i])
        for i in range(SIGNATURE_PARITY_WORDS)
    )
    hamming_distance = sum(map(F.bit_count, xor_words))
    total_size = F.col("size") + other["size"]
    pairs = salted_postings.join(probes, ["shingle", "slice"]).filter(
        (F.col("is_main") | (F.col("root") < other["root"]))
        & (F.col("size") <= other["room"])
        & (other["size"] <= F.col("room"))
        & (hamming_distance * (100 + near.percent) <= total_size * (100 - near.percent))
    )
    dissimilarity = (hamming_distance / total_size).alias("unlikeness")
    return pairs.select("doc_id", other["doc_id"].alias("other_id"), dissimilarity)


def _compute_prefixes(shingle_sets: DataFrame, near: NearDedupConfig) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one shared with a match.

    ``room`` is the maximum size of a matching set in that case, given that no rarer shingle
    contributes to the overlap.
    """
    shingles = shingle_sets.select(
        "doc_id", "set_key", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = materialize(
        shingles.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    shared_shingles = lookup_join(shingles, frequencies, "shingle").filter(
        "uses IS NOT NULL"
    )
    frequency_window = Window.partitionBy("doc_id", "set_key").orderBy(
        F.desc("uses"), "shingle"
    )
    max_overlap = F.row_number().over(frequency_window).cast("long")
    max_match_size = F.floor(max_overlap * (100 + near.percent) / near.percent) - F.col(
        "size"
    )
    in_prefix = 100 * F.col("room") >= near.percent * F.col("size")
    return materialize(
        shared_shingles.withColumn("room", max_match_size)
        .filter(in_prefix)
        .drop("uses")
    )


def _build_shingle_sets(
    docs: DataFrame, doc_ids: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Build shingle sets for ``doc_ids`` only, since the sets are larger than their texts."""
    texts = (
        select_texts(docs)
        .join(with_join_hint(doc_ids, doc_ids.count()), "doc_id", "semi")
        .distinct()
    )
    schema = (
        "doc_id long, set_key long, size long, shingles array<long>, parity array<long>"
    )
    return materialize(
        texts.mapInArrow(functools.partial(_shingle_batches, near=near), schema)
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Return the ``doc_id, other_id`` pairs whose exact Jaccard similarity meets the threshold."""
    candidates = materialize(pairs.select("doc_id", "other_id").distinct())
    shingle_lookup = shingle_sets.select("doc_id", "shingles")
    with_left_set = materialize(lookup_join(candidates, shingle_lookup, "doc_id"))
    with_both_sets = lookup_join(
        with_left_set, shingle_lookup.toDF("other_id", "other_shingles"), "other_id"
    )
    return with_both_sets.mapInArrow(
        functools.partial(_verify_pair_batches, near=near), "doc_id long, other_id long"
    )


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], near: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], near.shingle_words)
        signatures = np.array(
            [compute_circulant_minhash(s, near.bands * near.rows) for s in shingle_sets]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": list(map(len, shingle_sets)),
                "set_key": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "buckets": list(compute_band_hashes(signatures, near.bands)),
            }
        )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], near: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], near.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "set_key": [
                    xxhash.xxh3_64_intdigest(shingles) >> 1 for shingles in shingle_sets
                ],
                "size": list(map(len, shingle_sets)),
                "shingles": shingle_sets,
                "parity": list(map(parity_bits, shingle_sets)),
            }
        )


def _verify_pair_batches(
    batches: Iterable[pa.RecordBatch], near: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    def meets_threshold(left: pa.ListScalar, right: pa.ListScalar) -> bool:
        merged = np.concatenate([left.values, right.values])
        merged.sort(kind="stable")
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap > 0 and 100 * overlap >= near.percent * (len(merged) - overlap)

    for batch in batches:
        mask = np.fromiter(
            map(meets_threshold, batch["shingles"], batch["other_shingles"]), bool
        )
        yield batch.select(["doc_id", "other_id"]).filter(mask)
