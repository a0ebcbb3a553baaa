import csv as python_csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.functions import csv
from tests.helpers import apply_column_function

RECORDS = st.lists(
    st.lists(st.text('a ,"\\é\t', max_size=6), min_size=1, max_size=5), min_size=40
)


def to_csv_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    python_csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(RECORDS)
def test_split_fields_round_trips_quoted_records(spark, records):
    lines = [to_csv_line(fields) for fields in records]
    assert apply_column_function(spark, csv.split_fields, lines) == records
    assert all(apply_column_function(spark, csv.is_well_quoted, lines))


def test_empty_line_parses_as_one_empty_field(spark):
    assert apply_column_function(spark, csv.split_fields, ["", '""', ","]) == [
        [""],
        [""],
        ["", ""],
    ]


def test_detects_unclosed_quote_and_keeps_preceding_fields(spark):
    # These synthetic lines are intentionally malformed.
    lines = ['a,"open', 'a,"x"",b', '"""']
    assert apply_column_function(spark, csv.is_well_quoted, lines) == [False] * 3
    assert apply_column_function(spark, csv.split_fields, lines) == [["a"], ["a"], []]


def test_quote_is_literal_unless_at_field_start(spark):
    lines = ['1,the "big" one,12.5', 'id,width 5",Price', 'a,"x,"y"z,b', ' "a,b"']
    assert apply_column_function(spark, csv.closed_fields, lines) == list(
        python_csv.reader(lines)
    )


def test_handles_long_fields_and_wide_records(spark):
    record = ['x"' * 200_000, *['"'] * 50_000]
    assert apply_column_function(spark, csv.split_fields, [to_csv_line(record)]) == [
        record
    ]
    assert apply_column_function(spark, csv.is_well_quoted, [to_csv_line(record)]) == [
        True
    ]


def test_to_integer_accepts_only_signed_ascii_digits_in_range(spark):
    fields = [
        " +07 ",
        "-2147483648",
        "2147483648",
        "1.0",
        "1e3",
        "\t1",
        "1\n",
        "٣",
        "",
        None,
    ]
    parsed = apply_column_function(
        spark, lambda field: csv.to_integer(field, "int"), fields
    )
    assert parsed == [7, -(2**31)] + [None] * 8


def test_to_decimal_accepts_fractions_and_exponents_but_rejects_non_numeric_text(spark):
    fields = ["1.5", " -2e-1 ", ".5", "3.", "1,5", "NaN", "inf", "1d", "e3", "."]
    assert (
        apply_column_function(spark, csv.to_decimal, fields)
        == [1.5, -0.2, 0.5, 3.0] + [None] * 6
    )


def test_missing_tokens_match_exactly(spark):
    assert all(
        apply_column_function(spark, csv.is_missing, [*csv.MISSING_TOKENS, None])
    )
    assert not any(
        apply_column_function(spark, csv.is_missing, ["na", " NA", "none", " "])
    )
