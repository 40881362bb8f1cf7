"""End-to-end layoff report tests on a small synthetic dataset with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from crewledger.catalog import COMMANDS
from crewledger.sources.tables import EMPLOYEE_SALARY, LAYOFF_ARCHIVE, LAYOFFS
from tests.support import assert_column_values, write_input_file, run_selected

TIED_DAY = date(2020, 1, 10)
LAST_DAY = date(2021, 1, 2)
RAW_DAY = date(2023, 3, 4)

# total_laid_off sums to zero for the Toys industry and is null for the earliest month.
ARCHIVE = [
    ("Café", "Oslo", "Food", 10, "9", TIED_DAY),
    ("CAFE", "oslo", "food", 10, "10", TIED_DAY),
    ("Bolt", None, "Food", 30, "1.0", date(2020, 3, 5)),
    ("Bolt", None, "Food", 5, None, None),
    ("Café", "Oslo", "Food", 25, "1", LAST_DAY),
    ("Dyne", None, "Toys", 1, None, date(2020, 1, 20)),
    ("Echo", None, "Toys", -1, "", date(2020, 2, 1)),
    ("Fern", None, None, None, "0.5", date(2019, 12, 31)),
]

RAW = [
    ("Café", None, "crypto coins", 5, "0.5", "3/4/2023", None, "United States."),
    ("CAFE", None, "crypto coins", 5, "0.5", "3/4/2023", None, "United States."),
    ("Café", "Oslo", "crypto coins", 5, "0.5", "3/4/2023"),
    ("Café", None, "", -1, None, "03/04/2023"),
    (" Café", None, None, None, None, "TBD"),
    (None, None, None, 0, "15%", "2/30/2023"),
]

FOOD_SHARES = [
    (80, Decimal(share)) for share in ("12.5", "12.5", "37.5", "6.25", "31.25")
]

# Maps each report name to the columns to check and their expected rows.
EXPECTED = {
    "layoff_overview": ("*", [(30, "9", date(2019, 12, 31), LAST_DAY, 80)]),
    "full_shutdowns": ("total_laid_off", [30, 25]),
    "company_totals": (
        "*",
        [("CAFE", 45), ("Bolt", 35), ("Dyne", 1), ("Echo", -1), ("Fern", None)],
    ),
    "yearly_totals": ("*", [(None, 5), (2019, None), (2020, 50), (2021, 25)]),
    "monthly_layoffs": (
        "reports tot_off",
        [(1, None), (3, 21), (1, -1), (1, 30), (1, 25)],
    ),
    "monthly_running_layoffs": (
        "month rol_total",
        [
            ("2019-12", None),
            ("2020-01", 21),
            ("2020-02", 20),
            ("2020-03", 50),
            ("2021-01", 75),
        ],
    ),
    "industry_running_total": (
        "total_laid_off industry_running_total",
        [(5, 5), (10, 25), (10, 25), (30, 55), (25, 80), (1, 1), (-1, 0), (None, None)],
    ),
    "industry_share_all": (
        "sum_layoff percentage",
        FOOD_SHARES + [(0, None)] * 2 + [(None, None)],
    ),
    "industry_share_known": ("sum_layoff percentage", FOOD_SHARES + [(0, None)] * 2),
    "company_year_rank": (
        "*",
        [
            ("Bolt", None, 5, 1),
            ("Fern", 2019, None, 1),
            ("Bolt", 2020, 30, 1),
            ("CAFE", 2020, 20, 2),
            ("Dyne", 2020, 1, 3),
            ("Echo", 2020, -1, 4),
            ("Café", 2021, 25, 1),
        ],
    ),
    "layoff_breakdown": (
        "*",
        [
            ("industry", "Food", 5, 80, 30),
            ("industry", "Toys", 2, 0, 1),
            ("industry", None, 1, None, None),
            ("country", None, 8, 80, 30),
            ("stage", None, 8, 80, 30),
        ],
    ),
    "industry_year_leaders": (
        "*",
        [
            ("Food", 2020, "Bolt", 30, 1, 60),
            ("Food", 2020, "CAFE", 20, 2, 40),
            ("Food", 2021, "Café", 25, 1, 100),
            ("Toys", 2020, "Dyne", 1, 1, None),
            ("Toys", 2020, "Echo", -1, 2, None),
        ],
    ),
    "company_concentration": (
        "company_rank running_total running_percentage",
        [
            (1, 45, Decimal("56.25")),
            (2, 80, 100),
            (3, 81, Decimal("101.25")),
            (4, 80, 100),
        ],
    ),
    "industry_rolling_months": (
        "*",
        [
            ("Food", "2020-01", 20, 20, 20),
            ("Food", "2020-03", 30, 50, 50),
            ("Food", "2021-01", 25, 25, 25),
            ("Toys", "2020-01", 1, 1, 1),
            ("Toys", "2020-02", -1, 0, 0),
        ],
    ),
    "industry_year_change": (
        "*",
        [
            ("Food", 2020, 50, None, None),
            ("Food", 2021, 25, 50, -50),
            ("Toys", 2020, 0, None, None),
        ],
    ),
    "industry_layoff_trend": ("months slope", [(13, -90 / 182), (13, -1 / 182)]),
    "repeated_announcements": ("*", [("CAFE", "Oslo", 10, TIED_DAY, TIED_DAY, 2, 10)]),
    "company_layoff_waves": ("*", [("CAFE", 2, TIED_DAY, LAST_DAY, 25, 45)]),
    "publish_layoff_reports": ("row_count", [1, 2, 5, 4, 5, 8, 8, 7, 7]),
    "correct_layoff_archive": ("total_laid_off", [10, 10, 30, 5, 25, 1, None]),
    "number_duplicates": ("row_num", [1, 2, 3, 1, 1, 1]),
    "find_duplicates": ("company row_num", [("Café", 2)]),
    "deduplicate_reports": (
        "company copies",
        [("CAFE", 3), ("Café", 1), (" Café", 1), (None, 1)],
    ),
    "industry_donor_pairs": ("*", [("CAFE", "crypto coins", 1, 3, 3, 1)]),
    "backfill_industry": (
        "industry filled",
        [("crypto coins", False)] * 3 + [("crypto coins", True)] + [(None, False)] * 2,
    ),
    "standardize_layoffs": (
        "company industry date",
        [(name, "Crypto", RAW_DAY) for name in ("Café", "CAFE", "Café")]
        + [("Café", None, RAW_DAY), ("Café", None, None), (None, None, None)],
    ),
    "cleaning_step_counts": (
        "*",
        [
            ("deduplicate", 1, 5),
            ("trim_company", 1, 5),
            ("standardize_industry", 2, 5),
            ("standardize_country", 1, 5),
            ("unreadable_date", 2, 5),
            ("blank_industry", 1, 5),
            ("backfill_industry", 2, 5),
            ("drop_unmeasured", 1, 4),
        ],
    ),
    "unmeasured_layoffs": ("company", [" Café"]),
    "label_rule_matches": ("label reports", [("Crypto", 3), ("United States", 2)]),
    "unreadable_date_shapes": ("*", [("TBD", 1, "TBD"), ("9/99/9999", 1, "2/30/2023")]),
    "implausible_measures": ("problem", ["negative_count", "unreadable_percentage"]),
    "distinct_values": ("label", [None, "", "crypto coins", None, "United States."]),
    "profile_layoff_columns": (
        "*",
        [
            ("company", 1, 0, 1, 3, 2, 5),
            ("location", 5, 0, 0, 1, 1, 4),
            ("industry", 2, 1, 0, 2, 2, 12),
            ("total_laid_off", 1, 0, 0, 3, 3, None),
            ("percentage_laid_off", 2, 0, 0, 2, 2, 3),
            ("date", 0, 0, 0, 4, 4, 10),
            ("stage", 6, 0, 0, 0, 0, None),
            ("country", 4, 0, 0, 1, 1, 14),
            ("funds_raised_millions", 6, 0, 0, 0, 0, None),
        ],
    ),
    "adhoc_layoff_sql": ("company company_reports", [("Café", 2), ("CAFE", 2)]),
    "clean_and_explore_layoffs": ("*", [("2023-03", 9, 9)]),
    "explore_cleaned_layoffs": (
        "*",
        [
            ("layoff_overview", 1, 9),
            ("full_shutdowns", 0, None),
            ("company_totals", 2, 9),
            ("yearly_totals", 2, 9),
            ("monthly_running_layoffs", 1, 9),
            ("company_year_rank", 2, 2),
            ("industry_running_total", 4, 27),
            ("industry_share_all", 4, 27),
            ("industry_share_known", 3, 27),
        ],
    ),
    "stream_clean_layoffs": ("total_laid_off", [5, 5, 5, -1, 0]),
    "stream_monthly_layoffs": ("*", [("2023-03", 4, 14, 14)]),
}


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("layoffs")
    for table, rows in (LAYOFF_ARCHIVE, ARCHIVE), (LAYOFFS, RAW), (EMPLOYEE_SALARY, []):
        write_input_file(
            input_dir, table, [dict(zip(table.columns, row)) for row in rows]
        )
    return run_selected(
        request, lambda name: COMMANDS[name](spark, str(input_dir)).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_column_values(reports[name].result(), *EXPECTED[name])
