"""Train/test splitting of releases, so that a model can be evaluated from its own output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5


def assign_split(is_labelled: Column) -> Column:
    """Return `unlabelled`, `test` or `train`. The train/test split is keyed on `release_id`, so it is deterministic."""
    return (
        F.when(~is_labelled, "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )


def is_held_out() -> Column:
    return F.expr(f"release_id % {TEST_SPLIT_MODULUS} = 0")
