"""Edge case tests for column expressions."""

import unicodedata
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import count_distinct, transform, when

from crewledger.functions import dates, delimited, numbers, text
from crewledger.sources.tables import LAYOFFS
from tests.support import evaluate_column_function, make_df, settings, utc


def assert_function_outputs(spark, function, expected: dict, data_type="string"):
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, expected, data_type)
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "spellings",
    [
        ["Café", "CAFE", "cafe", "Café", "ＣＡＦＥ", "Ca­fé"],
        ["Straße", "STRASSE", "STRAẞE"],
        ["Œuvre Ærø Łódź", "oeuvre aero lodz"],
        ["Οδός", "ΟΔΟΣ", "οδοσ"],
        ["Ёлка 🚀", "ЕЛКА 🚀"],
        ["İstanbul", "istanbul"],
        ["\N{ANGSTROM SIGN}ngström", "angstrom"],
        ["ガス", unicodedata.normalize("NFD", "ガス"), "ｶﾞｽ"],
    ],
)
def test_fold_ignores_case_and_accents(spark, spellings):
    assert len(set(evaluate_column_function(spark, text.fold, spellings))) == 1


def test_fold_distinguishes_whitespace_punctuation_and_null(spark):
    spellings = [
        "ab",
        " ab",
        "ab ",
        "ab\t",
        "a b",
        "ab.",
        "",
        " ",
        "工房",
        "商会",
        None,
    ]
    assert len(set(evaluate_column_function(spark, text.fold, spellings))) == len(
        spellings
    )


def assert_grouping_matches_collation(df):
    counts = df.agg(
        count_distinct(text.fold("text")),
        count_distinct(text.collate_unicode("text")),
        count_distinct(text.fold("text"), text.collate_unicode("text")),
    ).first()
    assert len(set(counts)) == 1


def test_fold_matches_unicode_collation_on_european_letters(spark):
    blocks = [
        range(0x41, 0x180),
        range(0x386, 0x3CF),
        range(0x400, 0x460),
        range(0x1E00, 0x1F00),
    ]
    letters = {chr(code) for block in blocks for code in block if chr(code).isalpha()}
    # The collation distinguishes these from I and И, but folding treats them as accented forms.
    letters -= set("ıйЙ")
    forms = {
        unicodedata.normalize(form, letter)
        for letter in letters
        for form in ("NFC", "NFD")
    }
    assert_grouping_matches_collation(
        make_df(spark, [[f"x{form}x"] for form in forms], text="string")
    )


def test_fold_matches_unicode_collation_on_sample_reports(spark, medium_sample):
    columns = ["company", "location", "industry", "stage", "country"]
    reports_df = LAYOFFS.read(spark, medium_sample)
    assert_grouping_matches_collation(
        reports_df.unpivot([], columns, "column", "text").distinct()
    )


def test_like_folded_ignores_accents_in_both_operands_and_respects_order(spark):
    expected = {
        "the UNITÉD\nstates.": True,
        "UnitedStates": True,
        "States, United": False,
    }
    assert_function_outputs(
        spark, partial(text.like_folded, pattern="%únited%states%"), expected
    )
    assert_function_outputs(spark, partial(text.like_folded, pattern="%"), {None: None})


def test_letter_position_counts_code_points(spark):
    expected = {"Émele": 1, " Eve": 2, "🚀🚀e": 3, "áé": 3, "ße": 2, "Bob": 0, "": 0}
    assert_function_outputs(
        spark, partial(text.letter_position, letter="e"), {**expected, None: None}
    )


def test_words_returns_folded_alphanumeric_tokens(spark):
    assert_function_outputs(
        spark, text.words, {'Web3 / "Crýpto"': ["WEB3", "CRYPTO"], " ": [], None: []}
    )


def test_parse_month_day_year_requires_valid_date_and_exact_format(spark):
    valid = {
        "2/7/2021": date(2021, 2, 7),
        "02/29/2024": date(2024, 2, 29),
        "1/1/0001": date.min,
    }
    invalid = [
        "2/29/2023",
        "0/1/2023",
        "2/7/21",
        "2/7/2021 0:00",
        "2/7/2021\n",
        "1/1/0000",
    ]
    expected = valid | dict.fromkeys([*invalid, None])
    assert_function_outputs(spark, dates.parse_month_day_year, expected)


def test_parse_month_day_year_matches_python_date(spark):
    def date_or_none(year, month, day):
        with suppress(ValueError):
            return date(year, month, day)

    date_parts = product([1582, 1900, 2000, 2023, 2024, 9999], range(14), range(33))
    expected = {f"{m}/{d}/{y}": date_or_none(y, m, d) for y, m, d in date_parts}
    assert_function_outputs(spark, dates.parse_month_day_year, expected)


def parse_csv_line_reference(line: str) -> list[str] | None:
    """Parse a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_csv_parsing_matches_reference_parser_on_all_short_lines(spark):
    def parse_fields(line):
        unquoted = transform(delimited.split_fields(line), delimited.unquote)
        return when(delimited.is_well_quoted(line), unquoted)

    lines = [
        "".join(line)
        for length in range(8)
        for line in product('🚀\n",', repeat=length)
    ]
    assert_function_outputs(
        spark, parse_fields, {line: parse_csv_line_reference(line) for line in lines}
    )


def test_parse_iso_date_requires_valid_date_and_exact_format(spark):
    invalid = [
        "1900-02-29",
        "2000-2-29",
        " 2000-02-29",
        "2000-02-29T",
        "0000-01-01",
        "2000",
        "",
    ]
    expected = {"2000-02-29": date(2000, 2, 29), **dict.fromkeys(invalid)}
    assert_function_outputs(spark, dates.parse_iso_date, expected)


def test_utc_week_start_ignores_session_time_zone(spark):
    expected = {
        utc(2026, 3, 1, 23, 59, 59): date(2026, 2, 23),
        utc(2026, 3, 2): date(2026, 3, 2),
        utc(1969, 12, 28, 23): date(1969, 12, 22),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_function_outputs(spark, dates.utc_week_start, expected, "timestamp")


def test_reads_as_one_is_exact(spark):
    ones = ["1", "1.0", " 1 ", "+01.", "10e-1", ".1E1"]
    others = [
        "10",
        "-1",
        "0.99999999999999999999",
        "1\t",
        "1d",
        "1.0.",
        "100%",
        "",
        None,
    ]
    expected = {**dict.fromkeys(ones, True), **dict.fromkeys(others, False)}
    assert_function_outputs(spark, numbers.reads_as_one, expected)


def test_parse_number_rejects_java_specific_literals(spark):
    expected = {
        " -.5e1": -5.0,
        "0.21": 0.21,
        **dict.fromkeys(["NaN", "1f", "0x1p0", "15%", ""]),
    }
    assert_function_outputs(spark, numbers.parse_number, expected)


def exact_percentage(part, total):
    if part is None or not total:
        return None
    with localcontext(prec=60):
        return (Decimal(part) * 100 / total).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize(
    ("function", "kind", "parts"),
    [
        (numbers.row_percentage, "int", [0, 1, -1, 3, 2**31 - 1, -(2**31), None]),
        (numbers.total_percentage, "bigint", [1, -1, 10**14 - 1, 10**14, None]),
    ],
)
def test_percentages_are_rounded_once_half_away_from_zero(spark, function, kind, parts):
    totals = [0, 1, 3, 800, -800, 20_000, 20_001, 2 * 10**18, 2 * 10**18 + 1, None]
    pairs_df = make_df(
        spark, [(p, t) for p in parts for t in totals], part=kind, whole="bigint"
    )
    for part, total, percentage in pairs_df.select(
        "*", function("part", "whole")
    ).collect():
        assert percentage == exact_percentage(part, total), (part, total)


@pytest.mark.parametrize(
    ("values", "floor"), [([1, 2], 1), ([-1, -2], -2), ([None], None)]
)
def test_mean_floor_rounds_down(spark, values, floor):
    df = make_df(spark, zip(values), value="int")
    assert df.agg(numbers.mean_floor("value")).first()[0] == floor
