"""Current state and change log, from rows of ``member_id, category, rfm_score, created_on``.

Reruns can leave several rows for one member and day. The *entry* for that day is the row with
the least score, then the least category. Rows are reduced to entries before any per-member
window, so such a window holds one row per day at most.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.operators.ranking import get_first_per_key
from clientele.schemas import SNAPSHOT_SCHEMA

# Maps each entry column to the column that holds the previous entry's value.
PREVIOUS_COLUMNS = {
    "category": "previous_category",
    "rfm_score": "previous_score",
    "created_on": "previous_on",
}


def _tiebreak_order() -> list[Column]:
    return [F.asc_nulls_last("rfm_score"), F.asc_nulls_last("category")]


def entries(df: DataFrame) -> DataFrame:
    """Deduplicate to one row per member and day."""
    return get_first_per_key(df, ["member_id", "created_on"], _tiebreak_order())


def get_latest_per_member(
    df: DataFrame, extra_tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return each member's latest entry, breaking remaining ties by ``extra_tiebreakers``."""
    order_by = [
        F.desc("created_on"),
        *_tiebreak_order(),
        *map(F.asc_nulls_last, extra_tiebreakers),
    ]
    return get_first_per_key(df, ["member_id"], order_by)


def is_logged() -> Column:
    """Return whether an entry is a member's first, or a change between two non-null categories."""
    category_changed = F.col("category") != F.col("previous_category")
    return F.col("previous_on").isNull() | F.coalesce(category_changed, F.lit(False))


def with_previous_values(df: DataFrame) -> DataFrame:
    """Return all entries with the previous entry's values, ``logged`` and ``is_newest``."""
    member_window = Window.partitionBy("member_id").orderBy("created_on")
    window_cols = {
        previous: F.lag(current).over(member_window)
        for current, previous in PREVIOUS_COLUMNS.items()
    }
    window_cols["is_newest"] = F.lead("created_on").over(member_window).isNull()
    return entries(df).withColumns(window_cols).withColumn("logged", is_logged())


def get_previous_per_member(df: DataFrame) -> DataFrame:
    """Return the second-latest entry for each member who has one."""
    latest = with_previous_values(df).filter(
        F.col("is_newest") & F.col("previous_on").isNotNull()
    )
    return latest.select("member_id", *PREVIOUS_COLUMNS.values()).toDF(
        "member_id", *PREVIOUS_COLUMNS
    )


def get_pending_changes(df: DataFrame) -> DataFrame:
    """Return the latest entries to log, with ``kind`` set to ``first_seen`` or ``changed``."""
    change_type = F.when(F.col("previous_on").isNull(), "first_seen").otherwise(
        "changed"
    )
    pending = with_previous_values(df).filter(F.col("is_newest") & F.col("logged"))
    return pending.select(
        *SNAPSHOT_SCHEMA.names, change_type.alias("kind"), *PREVIOUS_COLUMNS.values()
    )


def upsert_snapshot(state: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a daily snapshot into the state, returning one row per member in either input.

    Adds ``previous_category`` and ``logged``. A member missing from the snapshot keeps the
    existing row and is not logged again.
    """
    previous_cols = [
        F.col(current).alias(previous) for current, previous in PREVIOUS_COLUMNS.items()
    ]
    previous_state = get_latest_per_member(state.select(*SNAPSHOT_SCHEMA.names)).select(
        "member_id", *previous_cols
    )
    joined = get_latest_per_member(snapshot.select(*SNAPSHOT_SCHEMA.names)).join(
        previous_state, "member_id", "full"
    )
    in_snapshot = F.col("created_on").isNotNull()
    merged_cols = [
        F.when(in_snapshot, F.col(current)).otherwise(F.col(previous)).alias(current)
        for current, previous in PREVIOUS_COLUMNS.items()
    ]
    logged = (in_snapshot & is_logged()).alias("logged")
    return joined.select("member_id", *merged_cols, "previous_category", logged)


def reconcile_state_with_log(state: DataFrame, log: DataFrame) -> DataFrame:
    """Return members whose latest state and log rows disagree, with the reason in ``issue``."""

    def select_latest(df: DataFrame, prefix: str) -> DataFrame:
        renames = {"category": f"{prefix}_category", "created_on": f"{prefix}_on"}
        return (
            get_latest_per_member(df)
            .select("member_id", *renames)
            .withColumnsRenamed(renames)
        )

    joined = select_latest(state, "state").join(
        select_latest(log, "log"), "member_id", "full"
    )
    issue = (
        F.when(F.col("log_on").isNull(), "missing_in_log")
        .when(F.col("state_on").isNull(), "missing_in_state")
        .when(
            ~F.col("state_category").eqNullSafe(F.col("log_category")),
            "category_differs",
        )
    )
    return joined.select("member_id", issue.alias("issue"), *joined.columns[1:]).dropna(
        subset="issue"
    )
