"""Match rating lines to participants by identifiers and names, for lines the exact join misses.

Each of the 31 combinations of the five match fields is a blocking key that yields at most one
candidate per line: the matching participant with the lowest id. Placeholder identifiers and common
names therefore never cause a row explosion. A classifier then scores each candidate on its exact
matches, fuzzy matches and mismatches, and on how many other participants also match the line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    getbit,
    left,
    levenshtein,
    lit,
    min_by,
    regexp_replace,
    struct,
    to_json,
    translate,
    upper,
    xxhash64,
)

from musterroll.functions.parsing import to_double, to_long, to_text
from musterroll.models import classifier
from musterroll.models.subsets import subset_values, explode_subsets
from musterroll.operators.joins import join_on, lookup
from musterroll.operators.latest import get_max_row_per_key
from musterroll.sources.scratch import ScratchFolder, materialize

MATCH_FIELDS = ("ssn", "file", "last", "first", "middle")

_MATCH_THRESHOLD = 0.5

# Accented uppercase letters and the ASCII equivalents that other systems use.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUY"

# Stripped from names: quoted nicknames, suffixes after a comma, and non-letter characters.
_NAME_NOISE = r' "[^"]*+"|, *(JR|SR|II|III|IV)\b|\P{L}'


def _normalise_number(text: Column) -> Column:
    """Normalise to digits, so a spreadsheet's '7.0455917E7' equals a dashed '70-45-5917'."""
    parsed = to_double(text).try_cast("long")
    return coalesce(parsed, to_long(regexp_replace(text, "[^0-9]", ""))).cast("string")


def _normalise_name(text: Column) -> Column:
    return to_text(
        translate(regexp_replace(upper(text), _NAME_NOISE, ""), _ACCENTED, _UNACCENTED)
    )


def _normalise_match_fields(ssn_col: str) -> Column:
    numbers = (_normalise_number(col(name)) for name in (ssn_col, "file_nbr"))
    names = (
        _normalise_name(col(name)) for name in ("last_nm", "first_nm", "middle_nm")
    )
    return struct(
        *(value.alias(field) for field, value in zip(MATCH_FIELDS, (*numbers, *names)))
    )


def _build_blocking_keys(
    df: DataFrame, fields_col: str, *passthrough_cols: str
) -> DataFrame:
    """Build one ``key`` per field combination. Middle names are often initials, so use only that."""
    values = [col(fields_col)[name] for name in MATCH_FIELDS]
    values[-1] = left(values[-1], lit(1))
    key = xxhash64("subset", *subset_values(values)).alias("key")
    return (
        explode_subsets(df, values)
        .filter(col("subset") > 0)
        .select(*passthrough_cols, "subset", key)
    )


def _find_candidates(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Pair each line with the representative record of each of its blocking keys.

    ``holders`` is the minimum participant count over the pair's keys, and ``subsets`` is a bitmask
    of the field combinations that match no other participant.
    """
    representatives = (
        _build_blocking_keys(records, "theirs", "participant", "record")
        .groupBy("key", "participant")
        .agg(F.min("record").alias("record"))
        .groupBy("key")
        .agg(
            min_by("record", "participant").alias("record"), count("*").alias("holders")
        )
    )
    unique_subset_bit = expr("if(holders = 1, shiftleft(1L, subset), 0L)")
    # Force a sort-merge join: Spark underestimates the exploded keys and would broadcast them.
    pairs = (
        join_on(
            _build_blocking_keys(lines, "ours", "line_no").hint("merge"),
            representatives,
            ["key"],
        )
        .groupBy("line_no", "record")
        .agg(
            bit_or(unique_subset_bit).alias("subsets"),
            F.min("holders").alias("holders"),
        )
    )
    return join_on(join_on(pairs, records, ["record"]), lines, ["line_no"])


def _build_features() -> classifier.Features:
    features = {"fits_several": col("holders") > 1, "fits_many": col("holders") > 2}
    for index, field in enumerate(MATCH_FIELDS):
        line_value = col("ours")[field]
        record_value = col("theirs")[field]
        is_similar = levenshtein(line_value, record_value, 2) > 0
        if field in ("ssn", "file"):
            features[f"{field}_fits_nobody_else"] = (
                getbit("subsets", lit(1 << index)) == 1
            )
        else:
            is_similar |= line_value.startswith(record_value) | record_value.startswith(
                line_value
            )
        features[f"{field}_same"] = line_value == record_value
        features[f"{field}_close"] = (line_value != record_value) & is_similar
        features[f"{field}_contradicts"] = (line_value != record_value) & ~is_similar
    return features


def match_lines(
    rating_fields: DataFrame,
    monthly_fields: DataFrame,
    held_out: Column,
    model_path: str,
) -> DataFrame:
    """Return each line's most likely participant and its ``score``, or nulls if none matches.

    The model is trained on the participant ids of the lines that are not ``held_out``. It is saved
    to the new directory ``model_path``, and the saved model is used for scoring.
    """
    label = to_long(col("participant_id")).alias("label")
    participant = to_long(col("ptcpnt_id")).alias("participant")
    with ScratchFolder(rating_fields.sparkSession, "rating-matches") as scratch:
        lines = scratch.save(
            rating_fields.select(
                "line_no",
                held_out.alias("held_out"),
                label,
                _normalise_match_fields("ssn_nbr").alias("ours"),
            )
        )
        records = scratch.save(
            monthly_fields.select(
                participant, _normalise_match_fields("vet_ssn_nbr").alias("theirs")
            )
            .dropna(subset="participant")
            .distinct()
            .withColumn("record", xxhash64("participant", to_json("theirs")))
        )
        candidates = scratch.save(_find_candidates(lines, records))

        training_df = candidates.filter(~col("held_out")).dropna(subset="label")
        classifier.train(
            training_df,
            _build_features(),
            col("participant") == col("label"),
            model_path,
        )
        scored = candidates.withColumn(
            "score", classifier.predict_probability(_build_features(), model_path)
        )
        best_candidates = get_max_row_per_key(
            scored, ["line_no"], ["score", "participant"]
        )

        matched = lookup(
            lines, best_candidates.filter(col("score") > _MATCH_THRESHOLD), ["line_no"]
        ).select(
            "line_no",
            "held_out",
            col("participant").alias("matched_participant_id"),
            "score",
        )
        return materialize(matched, "rating-matches")
