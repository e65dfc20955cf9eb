"""Tests for amount, date, file name and text functions: known cases and fuzzing against Python."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from kassebog.functions import amounts, dates, text
from kassebog.functions.file_names import (
    base_name,
    card_file_name,
    entry_file_name,
    escape_name,
    holder,
    unescape_name,
)
from kassebog.functions.free_form_dates import parse_free_form_date
from kassebog.operators.entries import with_booking_dates, with_date_order
from kassebog.queries.accounts import free_form_date_parse
from tests import by_hand, odd_tables
from tests.helpers import assert_same_rows, evaluate_column_function, create_df


def assert_maps(spark, column_fn, cases, data_type="string"):
    results = zip(
        cases.items(),
        evaluate_column_function(spark, column_fn, list(cases), data_type),
        strict=True,
    )
    mismatches = [
        f"{value!r}: {actual}, not {expected}"
        for (value, expected), actual in results
        if actual != expected
    ]
    assert not mismatches, "\n".join(mismatches)


def generate_random_strings(fragments, max_fragments, count=3000):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_parse_amount_on_known_values(spark):
    valid = {
        "-12,50": -12.5,
        "1.234": 1.234,
        "-,5": -0.5,
        "+5": 5,
        "-1,2E+03": -1200,
        " 7 ": 7,
    }
    invalid = [
        None,
        "",
        "1.234,56",
        "1 000",
        "5-",
        "1d",
        "NaN",
        "1e16",
        "1_0",
        "１",
        "5\x1f",
    ]
    assert_maps(spark, amounts.parse_amount, valid | dict.fromkeys(invalid))


def test_parse_amount_matches_reference_on_random_input(spark):
    texts = generate_random_strings("0012599,,.-+eE \xa0\nd", 7)
    actual = evaluate_column_function(spark, amounts.parse_amount, texts)
    assert list(map(repr, actual)) == [
        repr(by_hand.parse_amount(value)) for value in texts
    ]


def test_amounts_are_formatted_with_fewest_digits(spark):
    rng = random.Random(2)
    values = [
        100.0,
        -12.5,
        0.004,
        1e7,
        2e-3,
        1e-7,
        0.1 + 0.2,
        9007199254740993.0,
        0.0,
        None,
    ]
    values += [rng.randrange(10 ** rng.randint(1, 17)) / 100 for _ in range(3000)]
    values += [rng.random() * 10 ** rng.randint(-9, 15) for _ in range(3000)]
    actual = evaluate_column_function(spark, amounts.spell_amount, values, "double")
    assert actual == [by_hand.format_amount(value) for value in values]


def test_as_money_rounds_decimal_strings_half_up(spark):
    cases = {
        "2,675": Decimal("2.68"),
        "0,004": Decimal("0.00"),
        "100,0": Decimal("100.00"),
    }
    assert_maps(spark, amounts.as_money, cases)


def test_date_format_is_inferred_per_file(spark, any_limits):
    rng = random.Random(3)
    values = [value for style in odd_tables.DATE_STYLES for value in style]
    values += [
        "2/30/2024",
        "2/29/2024",
        "29.2.1900",
        "13/13/2025",
        "1/1/25",
        "2025/01/02\n",
    ]
    files = [rng.choices(values, k=rng.randint(1, 3)) for _ in range(1500)]
    rows = [
        {
            "file_name": str(file_no),
            "row_no": row_no,
            "booking_date": value,
            "booked_on": booked_on,
        }
        for file_no, texts in enumerate(files)
        for row_no, (value, booked_on) in enumerate(
            zip(texts, by_hand.parse_file_dates(texts))
        )
    ]
    raw_df = create_df(
        spark, rows, "file_name string, row_no bigint, booking_date string"
    )
    parsed_df = with_booking_dates(with_date_order(raw_df))
    assert_same_rows(parsed_df.select(*raw_df.columns, "booked_on"), rows)


def test_null_date_formats_as_empty_month_and_year_zero(spark):
    assert_maps(spark, dates.month_text, {date(2025, 9, 30): "Sep", None: ""}, "date")
    assert_maps(spark, dates.year_text, {date(2025, 9, 30): "2025", None: "0"}, "date")


def test_free_form_dates(spark):
    fifth_of_march = [
        "5 March 2025",
        "March 5th, 2025",
        "05-Mar-25",
        "5MAR2025",
        "Wed, 5 Mar 2025 14:30:00 GMT",
        "onsdag den 5. marts 2025 kl. 14.30",
        "2025-03-05T23:59:59.5+01:00",
        "2025/03/05 00:00",
        "3/5/25 2 pm",
        "2025.3.5",
        " 20250305\xa0",
    ]
    cases = dict.fromkeys(fifth_of_march, date(2025, 3, 5)) | {
        "25-12-24": date(2024, 12, 25),
        "1 okt 99": date(1999, 10, 1),
        "maj 2024": date(2024, 5, 1),
        "2024": date(2024, 1, 1),
    }
    invalid = [
        None,
        "",
        "Reserveret",
        "31 Feb 2025",
        "5 Foo 2025",
        "12:30",
        "1/1/1500",
        "5",
    ]
    cases |= dict.fromkeys(invalid)
    assert_maps(spark, lambda value: parse_free_form_date(value, F.lit(2025)), cases)


def test_free_form_date_parsing_matches_pandas(spark):
    rng = random.Random(6)
    formats = (
        "%d %B %Y|%B %d, %Y|%b %-d %Y|%d-%b-%y|%d%b%Y|%Y %b %d|%Y-%b-%d|%b. %d, %Y|%A, %d %B %Y|"
        "%d-%m-%Y|%m-%d-%Y|%d/%m/%y|%m/%d/%y|%d.%m.%y|%y-%m-%d|%Y.%m.%d|%Y %m %d|%d %m %Y|%B %Y|"
        "%Y-%m|%m/%Y|%Y-%m-%d %H:%M|%Y-%m-%dT%H:%M:%S|%d/%m/%Y %H:%M:%S.%f|%m/%d/%Y %I:%M %p|"
        "%a %b %d %H:%M:%S %Y|%H:%M %d.%m.%Y|%Y%m%dT%H%M%S|%Y%m%d%H%M|%Y%m%d %H:%M|%d%m%y"
    ).split("|")
    offsets = (rng.randrange(30 * 365 * 86400) for _ in range(40))
    timestamps = [
        datetime(1996, 1, 1) + timedelta(seconds=offset) for offset in offsets
    ]
    texts = [ts.strftime(fmt) for fmt in formats for ts in timestamps]
    parsed = pd.to_datetime(texts, format="mixed", errors="coerce")
    cases = {value: ts.date() for value, ts in zip(texts, parsed) if ts is not pd.NaT}
    assert len(cases) > 0.95 * len(texts)
    assert_maps(
        spark,
        lambda value: parse_free_form_date(value, F.lit(date.today().year)),
        cases,
    )


def test_mixed_format_files_fall_back_to_free_form_date_parsing(spark, tmp_path):
    columns = ("file_name", "booking_date", "booked_on", "read_as")
    cases = [
        ("plain", "03/04/2025", date(2025, 4, 3), "standard"),
        ("mixed", "03/04/2025", date(2025, 3, 4), "standard"),
        ("mixed", "3 Apr 74", date(2074, 4, 3), "free_form"),
        ("mixed", "3 Apr 75", date(1975, 4, 3), "free_form"),
        ("mixed", "afventer", None, "unreadable"),
        ("mixed", None, None, "empty"),
    ]
    rows = [
        dict(zip(columns, case), row_no=row_no, arrived_at=datetime(2025, 6, 1))
        for row_no, case in enumerate(cases)
    ]
    parsed_df = free_form_date_parse(
        spark, odd_tables.write(tmp_path, {"account_rows": rows})
    )
    assert_same_rows(parsed_df.select(*columns), rows)


def test_extracts_account_holder_from_file_name(spark):
    cases = {
        "a-Vek-2025.csv": "Vek",
        "a - Vek - 1.csv": "Vek",
        "x-y/a-Vek-1.csv": "Vek",
        "a-Vek.csv": "NoPerson",
        "a-Vek.CSV": "Vek.CSV",
        "a-Vek.txt": "Vek.txt",
        "a.txt": "NoPerson",
        "a--b.csv": "",
    }
    assert_maps(spark, holder, cases)


def test_entry_file_name_preserves_card_statement_holder_and_name(spark):
    names = [
        f"{name}.txt"
        for name in generate_random_strings(["a", "-", "-", " ", "/", ".csv", "Ø"], 6)
    ]
    actual = evaluate_column_function(
        spark, lambda name: holder(entry_file_name(name)), names
    )
    assert actual == [by_hand.parse_account_holder(name) for name in names]
    assert (
        evaluate_column_function(
            spark, lambda name: card_file_name(entry_file_name(name)), names
        )
        == names
    )


def test_escaped_names_are_path_safe_and_round_trip(spark):
    names = generate_random_strings(
        ["%", "2F", "+", "/", ":", ".", "\n", "\0", "😀" * 30], 5
    )
    escaped = evaluate_column_function(spark, escape_name, names)
    segments = {segment for path in escaped for segment in path.split("/")}
    assert (
        not segments & {"", ".", ".."}
        and max(len(segment.encode()) for segment in segments) < 210
    )
    assert (
        evaluate_column_function(
            spark, lambda path: unescape_name(base_name(path)), escaped
        )
        == names
    )


def test_strip_removes_exactly_unicode_whitespace(spark):
    texts = generate_random_strings([*by_hand.SPACE, *"ab~!Øà\x1c​﻿" * 3], 4)
    expected = [
        {"value": value, "trimmed": value.strip(by_hand.SPACE)} for value in texts
    ]
    df = create_df(spark, expected, "value string").repartition(2)
    for column in ("value", F.col("value")):
        assert_same_rows(df.withColumn("trimmed", text.strip(column)), expected)


def test_token_counts_match_reference(spark):
    texts = generate_random_strings(
        ["ab", "AB", "Ø", "_", "1", "²", " ", " ", "-", "́", "書", "İ"], 9
    )
    actual = evaluate_column_function(
        spark, lambda value: text.value_counts(text.tokens(value)), texts
    )
    assert [dict(counts) for counts in actual] == [
        Counter(by_hand.tokens(t)) for t in texts
    ]


def test_decodes_windows_1252_and_utf8(spark):
    cp1252_cases = {
        bytes([b]): bytes([b]).decode("cp1252", "ignore") or None for b in range(256)
    }
    assert_maps(spark, text.decode_windows_1252, cp1252_cases, "binary")
    # Synthetic invalid UTF-8: a truncated sequence, an overlong encoding and a lone surrogate.
    utf8_cases = dict.fromkeys([b"a\xc3", b"\xc0\xaf", b"\xed\xa0\x80"])
    utf8_cases |= {"﻿﻿Ø".encode(): "﻿Ø", b"": ""}
    assert_maps(spark, text.decode_utf8, utf8_cases, "binary")
