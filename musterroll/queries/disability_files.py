"""Queries that cast, validate and profile the rating file and the monthly disability files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from musterroll.jobs import intake
from musterroll.plans import disability_files
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import open_archive, create_workspace
from musterroll.schemas import DOUBLE, MONTHLY_FILE, RATING_FILE, TEXT

_DECIMAL = r"' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *'"


def _cast_sql(expr: str, data_type: DataType) -> str:
    if data_type == TEXT:
        return f"nullif({expr}, '')"
    if data_type == DOUBLE:
        number = f"try_cast(trim({expr}) AS DOUBLE)"
        return f"if(regexp_full_match({expr}, {_DECIMAL}) AND isfinite({number}), {number}, NULL)"
    return sql.integer(expr, data_type.simpleString())


def rating_file_read(spark: SparkSession, location: str) -> DataFrame:
    """Parse each line of the rating file into its declared schema and count the failed casts.

    The source system declares some non-numeric fields as numeric. Malformed lines are not
    dropped.
    """
    return disability_files.parse_rating_lines(
        open_archive(spark, location)["rating_lines"]
    )


_TYPED_RATING_FIELDS = ", ".join(
    f"{_cast_sql(f'field[{position}]', field.dataType)} AS {field.name}"
    for position, field in enumerate(RATING_FILE, start=1)
)

TYPED_RATING_LINES_SQL = f"""
    SELECT line_no, {_TYPED_RATING_FIELDS}, len(field)::INTEGER AS field_count,
        (list_count([field[5], field[13], field[14], field[15]])
            - list_count([first_nm, combnd_degree_pct, icn, edipi]))::INTEGER AS bad_fields
    FROM {sql.RATING_FIELDS} WHERE trim(line, ' ') <> ''"""


def monthly_file_read(spark: SparkSession, location: str) -> DataFrame:
    """Read the monthly CSV files by column position and store them with their declared schema.

    A value that fails to cast becomes null, and the rest of its row is kept.
    """
    return intake.type_monthly_files(
        create_workspace(spark, location, ["disability_monthly"])
    )


_TYPED_MONTHLY_FIELDS = ", ".join(
    f"{_cast_sql(field.name, field.dataType)} AS {field.name}" for field in MONTHLY_FILE
)

TYPED_MONTHLY_ROWS_SQL = (
    f"SELECT {_TYPED_MONTHLY_FIELDS}, file_date FROM disability_monthly"
)


def monthly_file_validation(spark: SparkSession, location: str) -> DataFrame:
    """Count each monthly file's accepted rows, and its quarantined rows by failure reason.

    A spike in the share of one validation result indicates an upstream change.
    """
    monthly_df = open_archive(spark, location)["disability_monthly"]
    return intake.validate_monthly_files(create_workspace(spark, location), monthly_df)


MONTHLY_VERDICTS_SQL = f"""
    WITH parsed AS (
        SELECT file_date, ptcpnt_id, {sql.integer("cmbned_degree_dsblty", "INTEGER")} AS percentage,
            ({sql.integer("dsbl_dtr_dt", "INTEGER")})::VARCHAR AS rating_date
        FROM disability_monthly)
    SELECT file_date,
        CASE WHEN ptcpnt_id = 'PTCPNT_ID' THEN 'header'
            WHEN {sql.integer("ptcpnt_id")} IS NULL THEN 'bad_participant'
            WHEN percentage IS NULL OR percentage NOT BETWEEN 0 AND 100 THEN 'bad_percentage'
            WHEN regexp_full_match(rating_date, '[0-9]{{8}}')
                AND try_strptime(rating_date, '%Y%m%d') IS NOT NULL THEN 'ok'
            ELSE 'bad_rating_date' END AS verdict,
        count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY file_date) AS row_share
    FROM parsed GROUP BY file_date, verdict"""


def monthly_type_inference(spark: SparkSession, location: str) -> DataFrame:
    """Infer each field's type in each monthly file and flag schema drift.

    This gives early warning of fields that would become null when cast to the declared schema.
    """
    return disability_files.infer_field_types(
        open_archive(spark, location)["disability_monthly"]
    )


INFERRED_TYPES_SQL = f"""
    WITH cells AS (
        SELECT file_date, unnest({MONTHLY_FILE.names}) AS field_name,
            nullif(trim(unnest([{", ".join(MONTHLY_FILE.names)}]), ' '), '') AS cell
        FROM disability_monthly WHERE ptcpnt_id IS DISTINCT FROM 'PTCPNT_ID'),
    types AS (
        SELECT file_date, field_name,
            CASE count(cell) WHEN 0 THEN 'string'
                WHEN count({sql.integer("cell", "INTEGER")}) THEN 'int'
                WHEN count({sql.integer("cell")}) THEN 'bigint'
                WHEN count(*) FILTER (regexp_full_match(cell, {_DECIMAL})) THEN 'double'
                ELSE 'string' END AS inferred_type,
            count(cell) AS filled_count,
            count(*) FILTER (NOT regexp_full_match(cell, {_DECIMAL})) AS non_numeric_count
        FROM cells GROUP BY file_date, field_name)
    SELECT *, inferred_type <> lag(inferred_type, 1, inferred_type)
        OVER (PARTITION BY field_name ORDER BY file_date) AS type_changed
    FROM types"""
