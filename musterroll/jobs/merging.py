"""Configurable upsert by EDIPI, shared by the caregiver and disability jobs."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from musterroll.config import Rules
from musterroll.operators.merge import (
    CONFLICT,
    FATES,
    MergePlan,
    upsert,
    upsert_in_order,
)
from musterroll.sources.scratch import ScratchFolder

KEY = "edipi"

_log = logging.getLogger(__name__)


class MergeConflictError(ValueError):
    """Raised when multiple updates match one target row and the rules disallow quarantining."""


def merge_by_edipi(
    target: DataFrame,
    updates: DataFrame,
    rules: Rules,
    scratch: ScratchFolder,
    batch_col: str | None = None,
) -> MergePlan:
    """Plan the merge action for each update, in a single batch or in ``batch_col`` order.

    The actions are materialized in ``scratch`` so the table and the quarantine stay consistent.
    """
    if not rules.insert_without_edipi:
        updates = updates.dropna(subset=KEY)
    updates = scratch.save(updates)
    plan = (
        upsert_in_order(target, updates, KEY, batch_col)
        if batch_col
        else upsert(target, updates, KEY)
    )

    count_exprs = {action: count_if(col("fate") == action) for action in FATES}
    classified_updates, action_counts = scratch.save_measured(
        plan.updates, **count_exprs
    )
    _log.info("updates by fate: %s", action_counts)
    if rules.fail_on_conflict and action_counts[CONFLICT]:
        raise MergeConflictError(
            f"{action_counts[CONFLICT]} updates compete for stored EDIPIs"
        )
    return replace(plan, updates=classified_updates)
