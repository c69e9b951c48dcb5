"""Codes, identifier helpers and business predicates for source records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lpad, substring

from musterroll.config import Rules

# Association log codes: link states, change operations and the prisoner-of-war flag.
ACTIVE, MERGED = "A", "M"
INSERT, UPDATE, DELETE = "I", "U", "D"
FORMER_POW = "Y"

ICN_LENGTH = 10


def is_true(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def base_icn(full_icn: Column) -> Column:
    """Return the ICN without any trailing check digits."""
    return substring(full_icn, 1, ICN_LENGTH)


def is_well_formed_icn(icn: Column) -> Column:
    """Check whether a value consists of exactly `ICN_LENGTH` ASCII digits. Never null."""
    return is_true(icn.rlike(rf"\A[0-9]{{{ICN_LENGTH}}}\z"))


def is_valid_identifier(identifier: Column) -> Column:
    """Check for a digit from 1 to 9, rejecting placeholders such as '', '0' and 'UNKNOWN'."""
    return identifier.rlike("[1-9]")


def pad_percentage(percentage: Column) -> Column:
    """Zero-pad an integer to the three characters that the partner expects: 5 becomes '005'."""
    return lpad(percentage.cast("string"), 3, "0")


def is_active() -> Column:
    """Check whether an association row is active; a null ``active_code`` counts as active."""
    return (col("active_code") == ACTIVE) | col("active_code").isNull()


def is_active_link() -> Column:
    """Check whether an association row is an active insert or update."""
    return is_active() & col("op_code").isin(INSERT, UPDATE)


def is_active_pow_link() -> Column:
    """Check whether an association row is an active link for a former prisoner of war."""
    return is_active_link() & (col("pow_flag") == FORMER_POW)


def is_primary(rules: Rules) -> Column:
    """Check whether a care case belongs to a primary caregiver."""
    return col("applicant_type") == rules.primary_applicant


def is_eligible(rules: Rules) -> Column:
    """Check whether a care case has an eligible status or benefits that have not ended yet."""
    end = col("status_termination_date")
    return (
        col("status").isin(*rules.eligible_statuses)
        | end.isNull()
        | (end >= rules.run_date)
    )
