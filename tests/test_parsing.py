import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from musterroll.functions import parsing, records, times
from musterroll.plans.disability_files import split_rating_fields
from musterroll.schemas import RATING_FILE
from tests.support import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, frame, request):
    """Map each input to the result of a column function, with and without ANSI mode."""

    def apply(column_fn, inputs, data_type="string"):
        df = frame(f"value {data_type}", *((value,) for value in inputs))
        return dict(df.select("value", column_fn(col("value"))).collect())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply


def test_to_int_accepts_only_ascii_digits_with_optional_sign_and_padding(evaluate):
    valid = {
        "7": 7,
        "007": 7,
        "  +7 ": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "",
        " ",
        "7.0",
        "7X",
        "1 2",
        "+-1",
        "\t7",
        "7\n",
        "٧",
        "2147483648",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.to_int, expected) == expected


def test_to_long_is_limited_to_64_bit_range(evaluate):
    expected = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    assert evaluate(parsing.to_long, expected) == expected


def test_to_double_rejects_language_specific_literals_and_non_finite_values(evaluate):
    valid = {"1": 1.0, " -2.50 ": -2.5, "7.0455917E7": 70455917.0, "1e-2": 0.01}
    expected = valid | dict.fromkeys(
        [".5", "5.", "NaN", "Infinity", "1d", "0x1p3", "1e999"]
    )
    assert evaluate(parsing.to_double, expected) == expected


def test_type_step_infers_narrowest_type(evaluate):
    expected = {
        " 1": 0,
        "-2147483649": 1,
        "9" * 19: 2,
        "1.5": 2,
        "1,5": 3,
        " ": None,
        None: None,
    }
    assert evaluate(parsing.type_step, expected) == expected


def test_calendar_date_accepts_only_valid_eight_digit_dates(evaluate):
    valid = [20240229, 10000101, 15821010, 99991231]
    invalid = [
        20230229,
        19000229,
        20231301,
        20230100,
        9990101,
        100000101,
        -20230101,
        0,
        None,
    ]
    expected = {
        digits: date.fromisoformat(str(digits)) for digits in valid
    } | dict.fromkeys(invalid)
    assert evaluate(parsing.calendar_date, expected, "int") == expected


def test_to_time_converts_offset_timestamps_to_utc(evaluate):
    equivalent_timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-10T02:30:00.000Z",
        "2024-03-10T02:30:00.000+0000",
        "2024-03-09T21:30:00-05:00",
        "2024-03-10 08:00:00 +05:30",
        "2024-03-10T04:30:00+02",
    ]
    expected = dict.fromkeys(equivalent_timestamps, datetime(2024, 3, 10, 2, 30))
    expected |= {
        "2024-03-10": datetime(2024, 3, 10),
        "soon": None,
        "": None,
        None: None,
    }
    assert evaluate(parsing.to_time, expected) == expected


def test_percentages_are_padded_or_truncated_to_three_characters(evaluate):
    expected = {5: "005", 100: "100", 1234: "123", -5: "0-5", None: None}
    assert evaluate(records.pad_percentage, expected, "int") == expected


def test_base_icn_truncates_without_trimming_or_padding(evaluate):
    expected = {
        "7000000001V123456": "7000000001",
        " 7000000001": " 700000000",
        "70": "70",
    }
    assert evaluate(records.base_icn, expected) == expected


def test_csv_splitting_matches_standard_library(frame):
    rng, expected = Random(0), {}
    for _ in range(400):
        field_count = rng.randint(2, 6)
        fields = [
            "".join(rng.choices('a ,"\\#é', k=rng.randint(0, 4)))
            for _ in range(field_count)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = [field_count, *(fields + [""] * 4)[:4]]

    fields = split_rating_fields(frame("line string", *zip(expected)))
    parsed_df = fields.select("line", "field_count", *RATING_FILE.names[:4])
    assert {row[0]: list(row[1:]) for row in parsed_df.fillna("").collect()} == expected


def test_csv_fields_handles_wide_and_malformed_lines(evaluate):
    # Synthetic lines, deliberately corrupted for this test.
    expected = {
        "a" + "," * 30_000: ["a", *[""] * 30_000],
        '"' + 'x""' * 100_000 + '",b': ['x"' * 100_000, "b"],
        '"open,b': ['"open', "b"],
        'a"b,"c"d,"': ['a"b', '"c"d', '"'],
        'a\\,"b\\","",""""': ["a\\", "b\\", "", '"'],
        '\t,"two\nlines"': ["\t", "two\nlines"],
    }
    assert evaluate(parsing.csv_fields, expected) == expected


def test_time_arithmetic_ignores_dst_in_session_time_zone(frame):
    start = datetime(2024, 3, 10, 1, 30)
    end = datetime(2024, 3, 10, 3, 30, 0, 1)
    df = frame("start timestamp_ntz, end timestamp_ntz", (start, end))
    hour = timedelta(hours=1)
    start_bucket, end_bucket = (
        times.time_bucket(df[name], hour) for name in df.columns
    )
    result_df = df.select(
        times.seconds_between(df.start, df.end), end_bucket - start_bucket
    )
    assert tuple(result_df.first()) == (Decimal("7200.000001"), 2)
