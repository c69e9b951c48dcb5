"""Reuse a result across branches of a query plan without computing or storing it twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that upstream scans and shuffles run once per action.

    Spark reuses a shuffle only if it is identical in every branch, which predicate pushdown and
    column pruning can break. Neither passes through this no-op generator, so filter and select
    before calling this, and skip it when there is no upstream shuffle.
    """
    return df.select(inline(array(struct("*"))))
