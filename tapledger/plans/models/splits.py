"""Time-based train/test splits, so that a model is always evaluated on a later period than it was trained on."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.times import shift_timestamp


def split_by_age(ts_col: str, as_of: Column, train_days: int, test_days: int) -> Column:
    """Assign each row to a split by the age of ``ts_col`` at ``as_of``.

    Rows older than ``train_days`` are ``train``, other rows older than ``test_days`` are ``test``, and the
    rest are ``open``, meaning their outcome is not known yet.
    """
    return (
        F.when(shift_timestamp(ts_col, timedelta(days=train_days)) < as_of, "train")
        .when(shift_timestamp(ts_col, timedelta(days=test_days)) < as_of, "test")
        .otherwise("open")
    )


def mask_open_outcome(outcome: Column) -> Column:
    """Return ``outcome``, or null for rows in the ``open`` split."""
    return F.when(F.col("split") != "open", outcome)
