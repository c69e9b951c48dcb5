"""Schemas for the source files and stored tables. Every column is nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


def to_string_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every column typed as a string, as in a raw text file."""
    return build_schema(**dict.fromkeys(schema.names, TEXT))


# One source version of the link between a person (ICN) and their identifier at a site.
ASSOCIATION = build_schema(
    icn=TEXT,
    site_sid=LONG,
    site_identifier=TEXT,
    active_code=TEXT,
    op_code=TEXT,
    pow_flag=TEXT,
    modified_at=TIME,
    edipi=TEXT,
    ingested_at=TIME,
)

INSTITUTION = build_schema(site_sid=LONG, institution_code=TEXT)

# File inventory of the landing folders; timestamps are epoch milliseconds.
LISTING = build_schema(file_path=TEXT, folder=TEXT, modification_time=LONG)

CAREGIVER_ROSTER = build_schema(
    caregiver_icn=TEXT,
    veteran_icn=TEXT,
    applicant_type=TEXT,
    dispositioned_date=DATE,
    benefits_end_date=DATE,
    caregiver_status=TEXT,
)

CAREGIVER_FEED = build_schema(
    caregiver_icn=TEXT,
    applicant_type=TEXT,
    caregiver_status=TEXT,
    dispositioned_date=DATE,
    benefits_end_date=DATE,
    veteran_icn=TEXT,
    created_date=TIME,
)

DISABILITY_ROSTER = build_schema(ptcpnt_vet_id=TEXT)

# The 16 fields of the rating file, in file order, with the types declared by the source.
RATING_FILE = build_schema(
    edi_pi=TEXT,
    ssn_nbr=TEXT,
    file_nbr=TEXT,
    last_nm=TEXT,
    first_nm=INT,
    middle_nm=TEXT,
    payee_type_cd=TEXT,
    pt35_rating_dt=TEXT,
    pt35_prmlgn_dt=TEXT,
    effective_date=TEXT,
    end_dt=TEXT,
    pt_35_flag=TEXT,
    combnd_degree_pct=INT,
    icn=INT,
    edipi=INT,
    participant_id=TEXT,
)

# The 42 fields of a monthly disability file, in file order, with the types declared by the
# source. The participant ID is widened to 64 bits. Dates are yyyymmdd integers.
MONTHLY_FILE = build_schema(
    ptcpnt_id=LONG,
    file_nbr=DOUBLE,
    last_nm=TEXT,
    first_nm=TEXT,
    middle_nm=TEXT,
    suffix_nm=TEXT,
    sta_nbr=INT,
    branch_of_serv=TEXT,
    date_of_birth=INT,
    date_of_death=INT,
    vet_ssn_nbr=INT,
    svc_nbr=TEXT,
    amt_gross_or_net_award=INT,
    amt_net_award=INT,
    net_award_date=INT,
    specl_law_ind=INT,
    vet_ssn_vrfctn_ind=INT,
    widow_ssn_vrfctn_ind=INT,
    payee_ssn=INT,
    addrs_one_text=TEXT,
    addrs_two_text=TEXT,
    addrs_three_text=TEXT,
    addrs_city_nm=TEXT,
    addrs_st_cd=TEXT,
    addrs_zip_prefix_nbr=INT,
    mil_post_office_typ_cd=TEXT,
    mil_postal_type_cd=TEXT,
    country_type_code=INT,
    suspense_ind=INT,
    payee_nbr=INT,
    eod_dt=INT,
    rad_dt=INT,
    addtnl_svc_ind=TEXT,
    entlmt_cd=TEXT,
    dschrg_pay_grade_nm=TEXT,
    amt_of_other_retirement=INT,
    rsrvst_ind=TEXT,
    nbr_days_active_resrv=INT,
    cmbned_degree_dsblty=INT,
    dsbl_dtr_dt=INT,
    dsbl_typ_cd=TEXT,
    spcl_prov_cd=INT,
)

IDENTITY_TABLE = build_schema(
    icn=TEXT, participant_id=TEXT, edipi=TEXT, profile_id=TEXT
)

# A feed row mapped to the caregiver table's columns, before the EDIPI lookup.
CAREGIVER_RECORD = build_schema(
    icn=TEXT,
    veteran_icn=TEXT,
    batch_cd=TEXT,
    sc_combined_disability_percentage=INT,
    pt_indicator=TEXT,
    individual_unemployability=TEXT,
    status_last_update=TEXT,
    status_begin_date=DATE,
    status_termination_date=DATE,
    status=TEXT,
    event_created_date=TIME,
)

CAREGIVER_TABLE = build_schema(
    edipi=TEXT,
    icn=TEXT,
    batch_cd=TEXT,
    sc_combined_disability_percentage=INT,
    pt_indicator=TEXT,
    individual_unemployability=TEXT,
    status_begin_date=DATE,
    status_last_update=TEXT,
    status_termination_date=DATE,
    status=TEXT,
    sdp_event_created_timestamp=TIME,
)

DISABILITY_TABLE = build_schema(
    edipi=TEXT,
    icn=TEXT,
    batch_cd=TEXT,
    sc_combined_disability_percentage=TEXT,
    pt_indicator=TEXT,
    individual_unemployability=TEXT,
    status_begin_date=TEXT,
    status_last_update=TEXT,
    status_termination_date=TEXT,
    sdp_event_created_timestamp=TIME,
)

RUN_HISTORY = build_schema(
    job=TEXT,
    run_date=DATE,
    watermark_ms=LONG,
    file_count=LONG,
    upsert_rows=LONG,
    deduped_upsert_rows=LONG,
)

# Merge metrics for one monthly file: row counts by outcome.
MERGED_MONTH = build_schema(
    file_date=DATE,
    run_number=INT,
    row_count=LONG,
    inserted=LONG,
    outdated=LONG,
    quarantined=LONG,
    applied=LONG,
)

# Short names for two columns that the caregiver and disability tables share.
EVENT_TIME_COLUMN = "sdp_event_created_timestamp"
PERCENTAGE_COLUMN = "sc_combined_disability_percentage"
