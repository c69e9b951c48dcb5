"""Building blocks of the DuckDB SQL that stands beside the queries."""

AT_IDENTITY_SITES = "site_sid IN (5667, 6061, 6722)"
IS_ACTIVE = "(active_code = 'A' OR active_code IS NULL) AND op_code IN ('I', 'U')"
IS_EDIPI_REPORT = "site_sid = 5667 AND (active_code = 'A' OR active_code IS NULL)"
IS_PRIMARY = "applicant_type = 'Primary Caregiver'"
IS_ELIGIBLE = """(
    caregiver_status IN ('Approved', 'Pending Revocation/Discharge')
    OR benefits_end_date IS NULL OR benefits_end_date >= DATE '2024-04-01')"""

IDENTITY_WATERMARK = (
    "(SELECT max(watermark_ms) FROM run_history WHERE job = 'identity')"
)
CAREGIVER_START_MS = "1698710400000"
CAREGIVER_WATERMARK = f"""(
    SELECT coalesce(max(watermark_ms), {CAREGIVER_START_MS}) FROM run_history
    WHERE job = 'caregiver')"""

IN_NEW_ASSOCIATION_FILE = f"""file_path IN (
    SELECT file_path FROM landing_files
    WHERE coalesce(modification_time > {IDENTITY_WATERMARK}, true))"""


def in_feed_file_after(watermark: str) -> str:
    """Condition: the row is from a caregiver CSV file that landed after ``watermark``."""
    return f"""file_path IN (
        SELECT file_path FROM landing_files
        WHERE contains(file_path, 'csv') AND modification_time > {watermark})"""


def is_latest(keys: str, order: str) -> str:
    """Condition for ``QUALIFY``: no row with the same keys has a greater ``order``."""
    return f"rank() OVER (PARTITION BY {keys} ORDER BY {order} DESC NULLS LAST) = 1"


def integer(text: str, kind: str = "BIGINT") -> str:
    """Expression: the text as an integer, or null."""
    return (
        f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast(trim({text}) AS {kind}) END"
    )


def latest_versions(condition: str = "true") -> str:
    """Subquery: each link's newest rows among those that meet ``condition``."""
    return f"""(
        SELECT * FROM site_associations WHERE {condition}
        QUALIFY {is_latest("icn, site_sid, site_identifier", "modified_at")})"""


def current_links(condition: str = "true") -> str:
    """Subquery: the current links among the rows that meet ``condition``, marked ``ambiguous``."""
    return f"""(
        SELECT *,
            site_sid IS NOT NULL AND (
                count(icn) OVER (PARTITION BY site_sid, icn) > 1
                OR count(site_identifier) OVER (PARTITION BY site_sid, site_identifier) > 1
            ) AS ambiguous
        FROM (
            SELECT DISTINCT icn, site_sid, site_identifier, institution_code,
                modified_at AS last_modified
            FROM {latest_versions(condition)} LEFT JOIN institutions USING (site_sid)
            WHERE {IS_ACTIVE}))"""


def identity_table(condition: str = "true") -> str:
    """Subquery: the identity table that the rows which meet ``condition`` give."""
    return f"""(
        WITH links AS {current_links(f"{AT_IDENTITY_SITES} AND {condition}")},
        sure AS (SELECT * FROM links WHERE NOT ambiguous)
        SELECT persons.icn, corp.site_identifier AS participant_id, dod.site_identifier AS edipi,
            vets.site_identifier AS profile_id
        FROM (SELECT DISTINCT icn FROM links) persons
        LEFT JOIN sure corp ON corp.icn = persons.icn AND corp.institution_code = '200CORP'
        LEFT JOIN sure dod ON dod.icn = persons.icn AND dod.institution_code = '200DOD'
        LEFT JOIN sure vets ON vets.icn = persons.icn AND vets.institution_code = '200VETS')"""


EDIPI_OWNERS = f"""(
    SELECT DISTINCT edipi, icn FROM site_associations WHERE {IS_EDIPI_REPORT}
    QUALIFY {is_latest("edipi", "ingested_at")})"""

FEED = """(
    SELECT * REPLACE (left(veteran_icn, 10) AS veteran_icn), left(caregiver_icn, 10) AS icn
    FROM caregiver_feed)"""

ROSTER = """(
    SELECT * REPLACE (left(veteran_icn, 10) AS veteran_icn), left(caregiver_icn, 10) AS icn,
        TIMESTAMP '2023-10-31' AS created_date
    FROM caregiver_roster)"""

CAREGIVER_COLUMNS = """
    edipi, icn, 'CG' AS batch_cd, NULL::INTEGER AS sc_combined_disability_percentage,
    NULL::VARCHAR AS pt_indicator, NULL::VARCHAR AS individual_unemployability,
    dispositioned_date AS status_begin_date, NULL::VARCHAR AS status_last_update,
    benefits_end_date AS status_termination_date, caregiver_status AS status,
    created_date AS sdp_event_created_timestamp"""


def caregiver_updates(condition: str = "true") -> str:
    """Subquery: the merge-ready rows from the feed's eligible cases that meet ``condition``."""
    return f"""(
        SELECT {CAREGIVER_COLUMNS}
        FROM (
            SELECT DISTINCT icn, veteran_icn, caregiver_status, dispositioned_date,
                benefits_end_date, created_date
            FROM {FEED} WHERE {IS_PRIMARY} AND {IS_ELIGIBLE} AND {condition}
            QUALIFY {is_latest("icn", "created_date")})
        JOIN {EDIPI_OWNERS} USING (icn))"""


BEST_RECORD_PER_EDIPI = f"""(
    SELECT {CAREGIVER_COLUMNS} FROM {FEED} JOIN {EDIPI_OWNERS} USING (icn)
    WHERE {IS_PRIMARY} AND {IS_ELIGIBLE} AND edipi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY edipi
        ORDER BY created_date DESC NULLS LAST, icn DESC, caregiver_status DESC NULLS LAST,
            dispositioned_date DESC NULLS LAST, benefits_end_date DESC NULLS LAST) = 1)"""


def upsert(table: str, updates: str) -> str:
    """Subquery: ``table`` after one upsert of ``updates`` by EDIPI."""
    return f"""(
        WITH old AS (FROM {table}), new AS (FROM {updates}),
        single AS (FROM new QUALIFY count(*) OVER (PARTITION BY edipi) = 1)
        SELECT old.* FROM old ANTI JOIN single USING (edipi)
        UNION ALL SELECT single.* FROM old JOIN single USING (edipi)
        UNION ALL SELECT new.* FROM new ANTI JOIN old USING (edipi))"""


def upsert_in_order(table: str, updates: str) -> str:
    """Query: ``table`` after one upsert for each ``step`` of ``updates``, counted from 1."""
    one_step = upsert(
        "(SELECT * EXCLUDE (step, is_row) FROM states WHERE is_row)",
        "(SELECT * EXCLUDE (step) FROM steps WHERE step = (SELECT max(step) + 1 FROM states))",
    )
    return f"""
        WITH RECURSIVE steps AS MATERIALIZED (FROM {updates}),
        states AS (
            (SELECT 0 AS step, true AS is_row, * FROM {table}
             UNION ALL BY NAME SELECT 0 AS step, false AS is_row)
            UNION ALL
            SELECT (SELECT max(step) + 1 FROM states), *
            FROM (SELECT true AS is_row, * FROM {one_step} UNION ALL BY NAME SELECT false AS is_row)
            WHERE (SELECT max(step) FROM states) < (SELECT max(step) FROM steps))
        SELECT * EXCLUDE (step, is_row) FROM states
        WHERE is_row AND step = (SELECT max(step) FROM states)"""


RATING_FIELDS = """(
    SELECT line_no, line, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda raw: nullif(
            CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
    ) AS field
    FROM rating_lines)"""

FILE_RATINGS = f"""(
    SELECT line_no, {integer("field[16]")} AS participant_id,
        {integer("field[13]", "INTEGER")} AS percentage, field[12] AS pt_indicator
    FROM {RATING_FIELDS})"""

MONTHLY_RATINGS = f"""(
    SELECT file_date, {integer("ptcpnt_id")} AS participant_id,
        {integer("cmbned_degree_dsblty", "INTEGER")} AS percentage,
        {integer("dsbl_dtr_dt", "INTEGER")} AS rating_date, dsbl_typ_cd AS pt_indicator
    FROM disability_monthly)"""

ACCEPTED_RATINGS = f"""(
    FROM (FROM {MONTHLY_RATINGS} QUALIFY {is_latest("file_date, participant_id", "rating_date")})
    QUALIFY count(participant_id) OVER (PARTITION BY file_date, participant_id) <= 1)"""

PADDED_PERCENTAGE = "lpad(percentage::VARCHAR, 3, '0')"


def identified_participants(identities: str = "identity_correlations") -> str:
    """Subquery: identity rows with the participant as a number."""
    return f"(SELECT {integer('participant_id')} AS participant_id, edipi, icn FROM {identities})"
