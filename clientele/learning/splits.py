"""Deterministic hash-based splits that depend only on a row's key, not on other rows or order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientele.functions.values import column

SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2


def binary_label(label_col: str) -> Column:
    """Return the label as an integer if it is 0 or 1, otherwise null."""
    return F.when(column(label_col).isin(0, 1), column(label_col).cast("int"))


def _hash_key(key_col: str, seed: int) -> Column:
    """Hash the key to eight uniform hex digits, using MD5 so any SQL engine can reproduce it."""
    return F.substring(
        F.md5(F.concat(F.lit(f"{seed}:"), column(key_col).cast("string"))), 1, 8
    )


def is_held_out(
    key_col: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Flag approximately ``test_share`` of all keys for the test set."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    return _hash_key(key_col, seed) < f"{int(test_share * 16**8):08x}"


def is_validation_key(key_col: str, fraction: float = VALIDATION_FRACTION) -> Column:
    """Flag ``fraction`` of all keys for validation or calibration, disjoint from the test set."""
    return is_held_out(key_col, TEST_FRACTION + fraction) & ~is_held_out(key_col)


def assign_fold(key_col: str, num_folds: int, seed: int = SEED) -> Column:
    """Return the zero-based cross-validation fold for each key."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return (F.conv(_hash_key(key_col, seed), 16, 10).cast("long") % num_folds).cast(
        "int"
    )


def assign_split(label: Column, held_out: Column) -> Column:
    """Assign each row to the ``unlabelled``, ``test`` or ``train`` split."""
    return (
        F.when(label.isNull(), "unlabelled").when(held_out, "test").otherwise("train")
    )
