"""Deterministic train/holdout split for evaluating model accuracy."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod

HOLDOUT_MODULUS = 7


def is_held_out(key: str) -> Column:
    """Return true for every seventh key. Held-out rows are excluded from training but still get predictions."""
    return pmod(key, lit(HOLDOUT_MODULUS)) == 0
