"""Secret scanning based on corpus-wide ownership counts, using only built-in Spark functions.

Regexes find candidates. Distinct repositories and owners are then counted for each candidate's
hash across the corpus. A value published by many owners is treated as a documentation example,
while a high-entropy value with a single owner is probably a live credential. Raw values never
leave the scan: checkpoints, shuffles and results contain only their hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.documents import select_texts
from clientele.llm.spans import let
from clientele.operators.joins import lookup_join
from clientele.runtime import materialize


@dataclass(frozen=True)
class Detector:
    """Matches the ``value`` pattern after the ``lead`` prefix, leftmost first and without overlaps.

    A match is dropped if its value has fewer than ``shortest`` characters or does not match
    ``shape``. A ``tentative`` detector's match is reported only if it is classified as live and is
    not contained in another match.
    """

    kind: str
    value: str
    lead: str = ""
    shortest: int = 1
    shape: str = ""
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        shortest=12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
    Detector(
        "opaque",
        "[A-Za-z0-9+_-]{20,}",
        shape="^(?=.*[a-z])(?=.*[A-Z]).*[0-9]",
        tentative=True,
    ),
)

# Words commonly used in placeholder credentials.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx"
)


@dataclass(frozen=True)
class ClassificationThresholds:
    """Thresholds for classifying candidate secrets.

    A value is an example if it has at least ``example_owners`` owners, or multiple owners and at
    least ``example_repositories`` repositories. It is considered random if its entropy is at least
    ``least_entropy`` bits per character.
    """

    example_owners: int = 3
    example_repositories: int = 10
    least_entropy: float = 2.5


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    thresholds: ClassificationThresholds = ClassificationThresholds(),
    detectors: tuple[Detector, ...] = DETECTORS,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by ``match_start``, then detector.

    A finding has ``kind``, its value's ``start, end`` (zero-based code points, end exclusive),
    ``value_sha256``, ``owners``, ``repositories`` and a ``verdict``: ``example``, ``placeholder``
    (does not look random), ``shared`` (a few owners) or ``live`` (one owner). The full match,
    including a prefix such as ``token=``, spans ``match_start`` to ``end``.

    A null text has no findings. Null owners count as one owner, and an owner's null repositories
    count as one repository. Duplicate rows and rows with a null ID are scanned and returned as
    usual, and duplicates do not inflate counts. An empty corpus returns no rows. Long texts are
    scanned without truncation, and other columns are ignored regardless of their names.
    """
    matches = F.concat(
        *(_find_matches(detector, rank) for rank, detector in enumerate(detectors))
    )
    scanned_df = materialize(
        select_texts(docs, owner.alias("owner"), repository.alias("repository"))
        .withColumns({"row": F.monotonically_increasing_id(), "matches": matches})
        .drop("text")
    )
    candidates_df = materialize(_locate_matches(scanned_df))
    classified_df = lookup_join(
        candidates_df,
        materialize(compute_ownership_counts(candidates_df)),
        "value_sha256",
    )
    classified_df = classified_df.withColumn("verdict", _classify_finding(thresholds))
    reported_df = classified_df.filter(
        ~F.col("tentative") | (F.col("verdict") == "live")
    )

    finding = F.struct(
        "kind",
        "start",
        "end",
        "value_sha256",
        "owners",
        "repositories",
        "verdict",
        "match_start",
    ).alias("finding")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("match_start", "rank", finding))
    )
    findings_df = reported_df.groupBy("row").agg(
        sorted_findings["finding"].alias("findings")
    )
    joined_df = scanned_df.select("row", "doc_id").join(findings_df, "row", "left")
    return joined_df.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def compute_ownership_counts(candidates_df: DataFrame) -> DataFrame:
    """Count the distinct ``owners`` and ``repositories`` for each value hash.

    All three steps pre-aggregate before shuffling, so hot values or owners do not cause skew.
    """
    distinct_df = candidates_df.select("value_sha256", "owner", "repository").distinct()
    by_owner_df = distinct_df.groupBy("value_sha256", "owner").count()
    return by_owner_df.groupBy("value_sha256").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _find_matches(detector: Detector, rank: int) -> Column:
    """Return a detector's matches, each with its end offset from the end of the previous match."""
    pattern = f"{detector.lead}({detector.value})"

    def build_match_struct(match: Column, gap: Column) -> Column:
        return let(
            F.regexp_extract(match, pattern, 1),
            lambda value: F.struct(
                F.lit(rank).alias("rank"),
                F.lit(detector.kind).alias("kind"),
                F.lit(detector.tentative).alias("tentative"),
                (F.length(gap) + F.length(match)).alias("advance"),
                F.length(match).alias("match_length"),
                F.length(value).alias("length"),
                (
                    (F.length(value) >= detector.shortest) & value.rlike(detector.shape)
                ).alias("fits"),
                F.sha2(value, 256).alias("value_sha256"),
                _shannon_entropy(value).alias("entropy"),
            ),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split("text", pattern)).otherwise(matches)
        return F.zip_with(
            matches, F.slice(gaps, 1, F.size(matches)), build_match_struct
        )

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), zip_with_gaps)


def _shannon_entropy(value: Column) -> Column:
    """Return Shannon entropy in bits per character; 0 for placeholders or values with no letter."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    return F.when(
        value.rlike("[A-Za-z]") & ~value.rlike(_PLACEHOLDER_PATTERN), entropy
    ).otherwise(0.0)


def _locate_matches(scanned_df: DataFrame) -> DataFrame:
    """Return one row per valid match, with its ``match_start``, ``start`` and ``end`` offsets."""
    matches_df = scanned_df.select(
        "row", "owner", "repository", F.posexplode("matches")
    )
    row_window = Window.partitionBy("row")
    cumulative_window = Window.partitionBy("row", "rank").orderBy("pos")
    located_df = (
        matches_df.repartition("row")
        .select("*", "col.*")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter("fits")
    )
    covered_end = F.max(F.when(~F.col("tentative"), F.col("end"))).over(
        row_window.orderBy("start", "rank")
    )
    should_keep = ~F.col("tentative") | (
        F.col("end") > F.coalesce(covered_end, F.lit(0))
    )
    return (
        located_df.withColumn("fits", should_keep)
        .filter("fits")
        .drop("col", "pos", "advance", "fits")
    )


def _classify_finding(thresholds: ClassificationThresholds) -> Column:
    owners = F.col("owners")
    repositories = F.col("repositories")
    is_example = (owners >= thresholds.example_owners) | (
        (owners > 1) & (repositories >= thresholds.example_repositories)
    )
    return (
        F.when(is_example, "example")
        .when(F.col("entropy") < thresholds.least_entropy, "placeholder")
        .when(owners > 1, "shared")
        .otherwise("live")
    )
