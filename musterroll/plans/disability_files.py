"""Parsing, validation and profiling of the rating file and the monthly disability files."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lag,
    lit,
    size,
    trim,
    when,
)

from musterroll.functions import parsing
from musterroll.functions.records import is_true
from musterroll.schemas import MONTHLY_FILE, RATING_FILE, TEXT

VERDICT_ACCEPTED = "ok"


def split_rating_fields(lines: DataFrame) -> DataFrame:
    """Split each ``line`` of the rating file into string columns and add its ``field_count``.

    Missing or empty fields are null, and extra ones are ignored.
    """
    # The generator stops the optimiser from repeating the split inside every downstream filter.
    split_lines = lines.withColumn(
        "fields", explode(array(parsing.csv_fields(col("line"))))
    )
    field_columns = (
        parsing.to_text(get("fields", index)).alias(name)
        for index, name in enumerate(RATING_FILE.names)
    )
    return split_lines.select(
        *lines.columns, *field_columns, size("fields").alias("field_count")
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into their declared types and add data quality counts.

    ``field_count`` reveals missing or extra fields, and ``bad_fields`` counts failed casts.
    """
    typed_columns = parsing.parse_fields(RATING_FILE)
    cast_failures = (
        (col(field.name).isNotNull() & typed_columns[field.name].isNull()).cast("int")
        for field in RATING_FILE
        if field.dataType != TEXT
    )
    return split_rating_fields(lines.filter(trim("line") != "")).select(
        "line_no",
        *(column.alias(name) for name, column in typed_columns.items()),
        "field_count",
        reduce(add, cast_failures).alias("bad_fields"),
    )


def cast_monthly_rows(raw_df: DataFrame) -> DataFrame:
    """Cast monthly rows to their declared types; invalid values become null."""
    return raw_df.withColumns(parsing.parse_fields(MONTHLY_FILE))


def _is_header() -> Column:
    return col("ptcpnt_id").eqNullSafe("PTCPNT_ID")


def with_verdict(raw_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each monthly row: its first rejection reason, or `VERDICT_ACCEPTED`."""
    percentage = parsing.to_int(col("cmbned_degree_dsblty"))
    rating_date = parsing.calendar_date(parsing.to_int(col("dsbl_dtr_dt")))
    verdict = (
        when(_is_header(), "header")
        .when(parsing.to_long(col("ptcpnt_id")).isNull(), "bad_participant")
        .when(~is_true(percentage.between(0, 100)), "bad_percentage")
        .when(rating_date.isNull(), "bad_rating_date")
        .otherwise(VERDICT_ACCEPTED)
    )
    return raw_df.withColumn("verdict", verdict)


def count_verdicts(validated_df: DataFrame) -> DataFrame:
    """Count the rows per file and verdict, and compute their share of the file's rows."""
    counts = validated_df.groupBy("file_date", "verdict").agg(
        count("*").alias("row_count")
    )
    file_row_count = F.sum("row_count").over(Window.partitionBy("file_date"))
    return counts.withColumn("row_share", col("row_count") / file_row_count)


def infer_field_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type per monthly file and field, and flag drift from the prior file."""
    string_type_index = parsing.TYPE_WIDENING_ORDER.index("string")
    unpivoted = raw_df.filter(~_is_header()).unpivot(
        "file_date", MONTHLY_FILE.names, "field_name", "value"
    )
    widest_type_index = coalesce(F.max("step"), lit(string_type_index))
    inferred_types = (
        unpivoted.withColumn("step", parsing.type_step(col("value")))
        .groupBy("file_date", "field_name")
        .agg(
            lit(list(parsing.TYPE_WIDENING_ORDER))[widest_type_index].alias(
                "inferred_type"
            ),
            count("step").alias("filled_count"),
            count_if(col("step") == string_type_index).alias("non_numeric_count"),
        )
    )
    previous_type = lag("inferred_type").over(
        Window.partitionBy("field_name").orderBy("file_date")
    )
    return inferred_types.withColumn(
        "type_changed", is_true(col("inferred_type") != previous_type)
    )
