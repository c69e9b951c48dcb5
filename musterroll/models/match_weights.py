"""Estimate per-field match weights for record linkage without labelled data.

Fits the Fellegi-Sunter (1969) model by expectation-maximisation. The fit needs only the number of
record pairs with each agreement pattern, which can be derived from group sizes: n records with equal
values in some fields form n(n-1)/2 pairs that agree on at least those fields. The pairs themselves
are never materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from musterroll.functions.parsing import to_long
from musterroll.models.subsets import subset_values, explode_subsets
from musterroll.operators.latest import deduplicate_with_count
from musterroll.schemas import DOUBLE, LONG, TEXT, build_schema
from musterroll.sources.literals import create_dataframe

BLOCKING_KEYS = ("date_of_birth", "addrs_st_cd")
COMPARISON_FIELDS = ("last_nm", "first_nm", "vet_ssn_nbr", "branch_of_serv")

# Probabilities are clipped to these bounds so that no agreement pattern has zero likelihood.
_PROBABILITY_BOUNDS = (0.000001, 0.999999)

_WEIGHTS_SCHEMA = build_schema(
    field_name=TEXT,
    pair_count=LONG,
    agree_count=LONG,
    m_probability=DOUBLE,
    u_probability=DOUBLE,
    match_share=DOUBLE,
)


@dataclass(frozen=True)
class Mixture:
    """Fellegi-Sunter model parameters.

    ``match_share`` is the proportion of pairs that are matches. ``m`` and ``u`` hold each field's
    agreement probability among matches and non-matches respectively.
    """

    match_share: float
    m: np.ndarray
    u: np.ndarray


def most_frequent_values(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Return one row per key with the mode of each field, breaking ties by the smallest value."""
    value_counts = deduplicate_with_count(
        df.unpivot(key, list(fields), "field", "value").dropna(), "uses"
    )
    sort_key = struct(-col("uses"), "value")
    return value_counts.groupBy(key).agg(
        *(
            F.min(when(col("field") == name, sort_key))["value"].alias(name)
            for name in fields
        )
    )


def pattern_counts(
    records: DataFrame, blocking_keys: Sequence[str], fields: Sequence[str]
) -> list[int]:
    """Count within-block pairs agreeing on exactly each subset of ``fields``, indexed by bitmask."""
    field_cols = [col(name) for name in fields]
    group_sizes = (
        explode_subsets(records.dropna(subset=list(blocking_keys)), field_cols)
        .groupBy("subset", *blocking_keys, *subset_values(field_cols))
        .agg(count("*").cast("decimal(18,0)").alias("size"))
    )
    pair_totals = group_sizes.groupBy("subset").agg(
        F.sum(col("size") * (col("size") - 1))
    )

    counts = [0] * 2 ** len(fields)
    for mask, ordered_pairs in pair_totals.collect():
        counts[mask] = int(ordered_pairs) // 2
    # Use inclusion-exclusion to convert "at least these fields" counts to "exactly these fields".
    for bit in (1 << i for i in range(len(fields))):
        for mask in range(len(counts)):
            if not mask & bit:
                counts[mask] -= counts[mask | bit]
    return counts


def _agreement_matrix(field_count: int) -> np.ndarray:
    """Return a (pattern, field) matrix with 1 where the pattern agrees on the field."""
    return (np.arange(2**field_count)[:, None] >> np.arange(field_count)) & 1


def fit_mixture(
    counts: Sequence[int], field_count: int, iterations: int = 20
) -> Mixture:
    """Fit the model to `pattern_counts` by EM. Return the initial values if there are no pairs."""
    agreement = _agreement_matrix(field_count)
    pair_counts = np.array(counts, dtype=float)
    model = Mixture(0.1, m=np.full(field_count, 0.9), u=np.full(field_count, 0.1))
    for _ in range(iterations if pair_counts.any() else 0):
        p_match = model.match_share * np.where(agreement, model.m, 1 - model.m).prod(
            axis=1
        )
        p_non_match = (1 - model.match_share) * np.where(
            agreement, model.u, 1 - model.u
        ).prod(axis=1)
        matches, non_matches = (
            pair_counts * p / (p_match + p_non_match) for p in (p_match, p_non_match)
        )
        model = Mixture(
            float(np.clip(matches.sum() / pair_counts.sum(), *_PROBABILITY_BOUNDS)),
            m=np.clip(matches @ agreement / matches.sum(), *_PROBABILITY_BOUNDS),
            u=np.clip(
                non_matches @ agreement / non_matches.sum(), *_PROBABILITY_BOUNDS
            ),
        )
    return model


def participant_match_weights(monthly_fields: DataFrame) -> DataFrame:
    """Estimate each comparison field's weights, blocking participants on birth date and state."""
    df = monthly_fields.withColumn("participant", to_long(col("ptcpnt_id")))
    records = most_frequent_values(
        df, "participant", [*BLOCKING_KEYS, *COMPARISON_FIELDS]
    )
    counts = pattern_counts(records, BLOCKING_KEYS, COMPARISON_FIELDS)
    model = fit_mixture(counts, len(COMPARISON_FIELDS))
    agree_counts = np.array(counts) @ _agreement_matrix(len(COMPARISON_FIELDS))
    weights = (
        (name, sum(counts), agree_counts[i], model.m[i], model.u[i], model.match_share)
        for i, name in enumerate(COMPARISON_FIELDS)
    )
    return create_dataframe(monthly_fields.sparkSession, _WEIGHTS_SCHEMA, *weights)
