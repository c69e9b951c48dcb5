"""Read and write Parquet and CSV source files.

Folders are read recursively. Some readers accept a ``scan_filter``, which is applied directly to
the file scan so that predicates on file names or modification times can prune files. These readers
keep a ``file_path`` column if the files or the filter provide one.
"""

import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    btrim,
    col,
    concat,
    elt,
    last_day,
    lit,
    lower,
    make_date,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    transform,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from musterroll.config import Source
from musterroll.functions.parsing import csv_fields, parse_as
from musterroll.operators.conform import MissingColumnsError, require_columns
from musterroll.schemas import (
    DATE,
    INT,
    TEXT,
    to_string_schema,
    extend_schema,
    build_schema,
)
from musterroll.sources import storage
from musterroll.sources.scratch import ScratchFolder

ScanFilter = Callable[[DataFrame], DataFrame]

_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def every_file(scan_df: DataFrame) -> DataFrame:
    """Return the scan unchanged. This is the default ``scan_filter``."""
    return scan_df


def create_recursive_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader that includes all subfolders; by default Spark silently skips most."""
    return spark.read.option("recursiveFileLookup", True)


def decode_path(uri: Column) -> Column:
    """Decode a URL-encoded path reported by Spark, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def relative_path(spark: SparkSession, source: Source) -> Column:
    """Return a raw scan's file paths relative to the source, or its name if it is a single file."""
    prefix_pattern = (
        rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{0,{storage.depth(spark, source.path)}}}/"
    )
    return decode_path(regexp_replace("_metadata.file_path", prefix_pattern, ""))


def file_month(source: Source, default: date) -> Column:
    """Return the month-end date of each file in a raw scan. Filtering on it prunes whole files.

    If the source has a ``month_pattern``, the date is parsed from the file name and a mismatch is
    an error. Otherwise it comes from a ``file_date=yyyy-mm-dd`` folder, falling back to ``default``.
    """
    if not source.month_pattern:
        partition_value = regexp_extract(
            "_metadata.file_path", "/file_date=([^/]*)/", 1
        )
        return when(partition_value == "", lit(default)).otherwise(
            partition_value.try_cast(DATE)
        )
    file_name = decode_path(col("_metadata.file_name"))
    year, month = (
        regexp_extract(file_name, source.month_pattern, group).try_cast(INT)
        for group in (1, 2)
    )
    mismatch_error = raise_error(
        concat(lit("the month pattern does not fit the file "), file_name)
    )
    month_end = last_day(make_date(year, month, lit(1)))
    return when(month.between(1, 12), month_end).otherwise(mismatch_error)


def to_source_schema(schema: StructType, source: Source) -> StructType:
    """Return ``schema`` with its fields renamed to the source's column names."""
    return StructType([StructField(source.name_of(f.name), f.dataType) for f in schema])


def conform_to_schema(
    source_df: DataFrame, schema: StructType, source: Source, *extra_cols: Column
) -> DataFrame:
    """Rename and cast the source columns to match ``schema``, and append ``extra_cols``.

    Unparseable dates and timestamps become null.
    """
    source_types = {field.name.lower(): field.dataType for field in source_df.schema}

    def conform_column(field: StructField) -> Column:
        name = source.name_of(field.name)
        column = col(f"`{name}`")
        type_matches = source_types[name.lower()] == field.dataType
        return (column if type_matches else parse_as(column, field.dataType)).alias(
            field.name
        )

    lineage_cols = ["file_path"] if "file_path" in source_df.columns else []
    return source_df.select(*map(conform_column, schema), *lineage_cols, *extra_cols)


def validate_columns(
    reader: DataFrameReader, source: Source, schema: StructType
) -> list[str]:
    """Return the columns ``reader`` infers from one file, or the expected ones if no file exists.

    Raises if an expected column is missing, since it would otherwise be read as null.
    """
    expected_cols = to_source_schema(schema, source).names
    try:
        actual_cols = reader.load(source.path).columns
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if is_source_empty:
            return expected_cols
        raise
    require_columns(actual_cols, expected_cols, source.path)
    return actual_cols


def read_parquet(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    scan_filter: ScanFilter = every_file,
) -> DataFrame:
    """Read Parquet files with an explicit schema, after validating that its columns exist."""
    source_schema = to_source_schema(schema, source)
    if "file_path" in validate_columns(
        create_recursive_reader(spark).format("parquet"), source, schema
    ):
        source_schema = extend_schema(source_schema, file_path=TEXT)
    scan_df = create_recursive_reader(spark).schema(source_schema).parquet(source.path)
    return conform_to_schema(scan_filter(scan_df), schema, source)


def csv_options(source: Source) -> dict[str, str | bool]:
    """Return the CSV reader options for a source.

    Embedded quotes are escaped by doubling. The null sentinel never occurs in the data, so an
    unquoted empty field is read as null while a quoted one stays an empty string.
    """
    options = {"escape": '"', "nullValue": "\uffff", "multiLine": source.multiline}
    return {**options, "lineSep": source.line_end} if source.line_end else options


def read_csv_by_position(
    spark: SparkSession, source: Source, schema: StructType
) -> DataFrame:
    """Read headerless CSV fields by position as strings, tolerating malformed lines.

    Casting is left to `functions.parsing`, so an invalid value affects only its own field.
    """
    return (
        create_recursive_reader(spark)
        .schema(to_string_schema(schema))
        .options(**csv_options(source))
        .csv(source.path)
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read each line of the source's files into a ``value`` column."""
    return create_recursive_reader(spark).text(source.path, lineSep=source.line_end)


def check_csv_width(spark: SparkSession, source: Source, schema: StructType) -> None:
    """Raise if a non-empty source has no line with enough fields, which indicates a wrong file."""
    lines_df = read_lines(spark, source).filter(trim("value") != "")
    complete_df = lines_df.filter(size(csv_fields(col("value"))) >= len(schema))
    if complete_df.isEmpty() and not lines_df.isEmpty():
        raise MissingColumnsError(f"no line of {source.path} has {len(schema)} fields")


def read_csv_inferred(spark: SparkSession, source: Source) -> DataFrame:
    """Read CSV files that share the same header, using schema inference.

    Intended for exploring a new source. Inference costs an extra pass, and the types may change
    between deliveries, so no job relies on it.
    """
    reader = create_recursive_reader(spark).options(
        header=True, inferSchema=True, escape='"'
    )
    return reader.csv(source.path, multiLine=source.multiline, lineSep=source.line_end)


def read_csv_by_name(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    scan_filter: ScanFilter = every_file,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Read CSV files, resolving the schema's columns by name from each file's header.

    By default, Spark applies one file's column order to all files. Instead, this reads them by
    position in one scan and joins a per-file lookup of column positions, saved in ``scratch``.
    Raises if any file is missing a required column.
    """
    required_cols = to_source_schema(schema, source).names
    lines_df = scan_filter(_with_file_offset(read_lines(spark, source)))
    lines_df = lines_df.filter((col("_offset") == 0) & (trim("value") != ""))
    positions_df, metrics = (
        scratch or ScratchFolder(spark, "csv-layouts")
    ).save_measured(
        _get_field_positions(lines_df, required_cols),
        width=F.max(array_max("_places")),
        lacking=F.min(when(array_min("_places") == 0, col("_file"))),
    )
    if invalid_file := metrics["lacking"]:
        [header_cols] = (
            lines_df.filter(col("_file") == invalid_file)
            .select(_parse_header(col("value")))
            .first()
        )
        require_columns(header_cols, required_cols, invalid_file)

    # Leaving one column unread lets the parser accept any field count without flagging the line.
    *columns, unused_col = (
        f"_field_{index}" for index in range((metrics["width"] or 1) + 1)
    )
    positional_schema = build_schema(**dict.fromkeys([*columns, unused_col], TEXT))
    scan_df = (
        create_recursive_reader(spark)
        .options(**csv_options(source))
        .csv(source.path, positional_schema, header=True)
    )
    fields = {
        name: elt(col("_places")[index], *columns)
        for index, name in enumerate(required_cols)
    }
    aligned_df = (
        scan_filter(_with_file_offset(scan_df))
        .join(positions_df, "_file")
        .withColumns(fields)
    )
    return conform_to_schema(aligned_df, schema, source)


def _with_file_offset(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_offset": col("_metadata.file_block_start"),
        }
    )


def _parse_header(header: Column) -> Column:
    fields = csv_fields(lower(btrim(header, lit("\ufeff\r"))))
    return transform(fields, lambda name: trim(name))


def _get_field_positions(
    lines_df: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Return the 1-based header position of each required column per file, or 0 if it is missing.

    Blanking lines that cannot be a valid header keeps this a simple scan with few groups.
    """
    is_header_candidate = col("value").rlike(
        "(?iu)" + re.escape(max(required_cols, key=len))
    )
    positions = (
        array_position("names", name.lower()).cast(INT) for name in required_cols
    )
    return (
        lines_df.select(
            "_file",
            when(is_header_candidate, col("value")).otherwise("").alias("header"),
            monotonically_increasing_id().alias("position"),
        )
        .groupBy("_file", "header")
        .agg(F.min("position").alias("position"))
        .groupBy("_file")
        .agg(_parse_header(min_by("header", "position")).alias("names"))
        .select("_file", array(*positions).alias("_places"))
    )


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    header: bool,
    apart_by: Sequence[str] = (),
    suffix: str = "csv",
) -> None:
    """Write rows to a new folder as CSV files that round-trip through this module's readers."""
    # With a single column, an unquoted empty value would be a blank line, which readers skip.
    is_single_column = len(rows.columns) - len(apart_by) == 1
    writer = rows.write.options(**_CSV_WRITE_OPTIONS, extension=suffix).partitionBy(
        *apart_by
    )
    writer.csv(path, header=header, quoteAll=is_single_column)


def build_csv_output_source(path: str, listing: str | None = None) -> Source:
    """Build a `Source` for reading the output of `write_csv`."""
    return Source(path, listing=listing, multiline=True, line_end="\n")
