"""Generate small tables from a few edge-case values, so duplicates, ties and boundaries are common.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from crewledger.sources import tables
from tests.support import write_input_file, utc

MAX_INT = 2**31 - 1

COMPANIES = [
    *[
        "Café Nord",
        "CAFE NORD",
        "Café Nord",
        " Café Nord",
        "Café Nord ",
        "Café Nord\t",
    ],
    *[
        "Quelmárith Works",
        "QUELMARITH WORKS",
        "quelmarith works ",
        "Завод 🚀",
        "ЗАВОД 🚀",
    ],
    *['Ab "C", Inc.', "100%_", "note " * 400, "", " ", None],
]
INDUSTRIES = [
    *[
        "Retail",
        "RETAIL",
        "Retail ",
        "Décor",
        "Decor",
        "Crypto",
        "Crýpto",
        "web3 / crypto",
    ],
    *["", " ", None, None],
]
COUNTRIES = [
    "United States",
    "UNITÉD  STATES.",
    "UnitedStates",
    "States, United",
    "Perú",
    None,
]
COUNTS = [0, -1, 1, 5, 5, 5, 120, MAX_INT, None, None]
PERCENTAGES = [
    *["1", "1.0", " 1", "+1.", "10e-1"],
    *["1\t", "1d", "10", "9", "0.4", "n/a", "", None, None],
]
DATE_TEXTS = [
    *[
        "3/4/2023",
        "03/04/2023",
        "2/29/2024",
        "12/31/2019",
        "1/1/2020",
        "1/8/2020",
        "2/29/2023",
    ],
    *[
        "13/1/2023",
        "3/4/23",
        "3/4/2023\n",
        " 3/4/2023",
        "2023-03-04",
        "1/1/0000",
        "TBD",
        "",
        None,
    ],
]
DAYS = [
    None,
    *[date(2019, 12, 31) + timedelta(n) for n in (-300, -61, 0, 1, 8, 16, 60, 400)],
]

FIRST_NAMES = [
    "Émele",
    "emele",
    " Amir",
    "Ána",
    "ana ",
    "MONA",
    "🚀é",
    "é" * 50,
    "x" * 51,
    "",
]
LAST_NAMES = ["Orv", "ÓRV", " orv", "d'Esk", "y" * 50]
GENDERS = ["Female", "FEMALE", "F", "Male", "Male ", "Not stating", "", None]
AGES = [-1, 0, 35, 36, 37, 38, 40, 41, 126, None]
OCCUPATIONS = [
    "Director",
    "DIRÉCTOR",
    "Directorate Aide",
    "Park Mánager",
    "z" * 51,
    "",
    None,
]
SALARIES = [
    *[
        -10,
        0,
        10,
        49_999,
        50_000,
        50_010,
        55_000,
        55_001,
        60_000,
        60_001,
        70_000,
        70_001,
    ],
    *[95_239, 100_000, 100_001, None],
]
DEPARTMENT_NAMES = ["Parks", "Parks", "w" * 51, "", "Pools"]
DEPARTMENT_IDS = [1, 1, 1, 2, 3, 5, 99, None]
BIRTH_DATES = [
    "1990-01-31",
    "2000-02-29",
    "1900-02-29",
    "1990-1-31",
    "0000-01-01",
    "",
    None,
]
TIMES = [
    None,
    utc(2026, 3, 1, 23, 59, 59),
    utc(2026, 3, 2),
    utc(2026, 3, 8, 20),
    utc(1969, 12, 28),
]

FIELDS = [
    "a",
    "é ",
    "",
    "NULL",
    '"NULL"',
    '""',
    '"a,b"',
    '"a""b"',
    '""""',
    '"x\ny"',
    "null",
]
NUMBER_FIELDS = ["7", "-0", "007", '"12"', "", "NULL", "2147483647", "-2147483648"]
BAD_FIELDS = [
    '"open',
    'a"b',
    '"a"b',
    ' "a"',
    "a,b",
    "+1",
    " 1",
    "1.0",
    "2147483648",
    "-",
    "٣",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write each input table as two files and return the directory path."""
    rng = random.Random(seed)
    table_rows = [
        (tables.LAYOFFS, _generate_reports(rng, DATE_TEXTS)),
        (tables.LAYOFF_ARCHIVE, _generate_reports(rng, DAYS)),
        (tables.LAYOFF_LINES, _generate_lines(rng)),
        (tables.EMPLOYEE_DEMOGRAPHICS, _generate_demographics(rng)),
        (tables.EMPLOYEE_SALARY, _generate_salaries(rng)),
        (tables.PARKS_DEPARTMENTS, list(enumerate(DEPARTMENT_NAMES, start=1))),
        (tables.EMPLOYEE_LOG, _generate_log_entries(rng)),
        (tables.SALARY_CHANGES, _generate_changes(rng)),
        (tables.EMPLOYEE_INTAKE, _generate_submissions(rng)),
        (tables.ACTIVE_SESSIONS, _generate_sessions(rng)),
        (tables.SYSTEM_STATUS, [("fees", 0), ("fees", 0), ("pay", 1), (None, None)]),
    ]
    for table, rows in table_rows:
        rng.shuffle(rows)
        write_input_file(output_dir, table, rows[::2])
        write_input_file(output_dir, table, rows[1::2])
    return str(output_dir)


def _pick(rng: random.Random, *choices: list) -> tuple:
    return tuple(rng.choice(values) for values in choices)


def _add_skewed_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add random duplicates, then repeat the first row until it makes up a third of the table."""
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return with_duplicates + [rows[0]] * (len(with_duplicates) // 2)


def _generate_employee_id(rng: random.Random) -> int | None:
    return rng.choice([1] * 20 + list(range(2, 50)) + [None] * 2)


def _generate_reports(rng: random.Random, dates: list) -> list[tuple]:
    locations = ["Ärflo", "ARFLO", None]
    stages = ["Listed", "LISTED", None]
    funds = [0, 7, None]
    columns = [
        COMPANIES,
        locations,
        INDUSTRIES,
        COUNTS,
        PERCENTAGES,
        dates,
        stages,
        COUNTRIES,
        funds,
    ]
    rows = [_pick(rng, *columns) for _ in range(120)]
    for row in rng.choices(rows, k=200):
        col_index = rng.randrange(len(columns))
        rows.append(
            (*row[:col_index], rng.choice(columns[col_index]), *row[col_index + 1 :])
        )
    rows.append(("Lonely", "Vorpol", None, 3, None, dates[1], None, None, None))
    rows.append(("Nil", "Vorpol", "Unmeasured", None, None, dates[1], None, None, None))
    rows += [
        ("Nil", "Vorpol", "Zero sum", n, None, dates[2], None, None, None)
        for n in (2, -2)
    ]
    return _add_skewed_duplicates(rng, rows)


def _generate_lines(rng: random.Random) -> list[tuple]:
    header = ",".join(tables.LAYOFFS.columns)
    lines = [
        header,
        header,
        header + " ",
        "",
        None,
        "," * 8,
        '"' + 'a""' * 3000 + '"' + "," * 8,
    ]
    for _ in range(200):
        fields = list(
            _pick(rng, *[FIELDS] * 3, NUMBER_FIELDS, *[FIELDS] * 4, NUMBER_FIELDS)
        )
        if rng.random() < 0.5:
            fields[rng.choice([0, 3, 5, 8])] = rng.choice(BAD_FIELDS)
        lines.append(",".join(fields[: rng.choice([9] * 9 + [8])]))
    return [
        (line_no, "made_up.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_person(rng: random.Random) -> tuple:
    return _pick(rng, [*FIRST_NAMES, None], [*LAST_NAMES, None], AGES, GENDERS)


def _generate_demographics(rng: random.Random) -> list[tuple]:
    birth_dates = [date(1990, 1, 31), date(1990, 1, 31), date(1975, 6, 1), None]
    rows = [
        (n, *_generate_person(rng), rng.choice(birth_dates))
        for n in range(1, 70)
        if n % 9
    ]
    return [*rows, (200, "Only", "Child", 17, "Female", None)]


def _generate_salaries(rng: random.Random) -> list[tuple]:
    columns = [FIRST_NAMES, LAST_NAMES, OCCUPATIONS, SALARIES, DEPARTMENT_IDS]
    rows = [(rng.randrange(1, 45), *_pick(rng, *columns)) for _ in range(60)]
    rows += [
        (1, "Well", "Paid", "Director", salary, 2)
        for salary in (100_000, 100_001, 150_000)
    ]
    rows += [
        (300, "Most", "Paid", None, MAX_INT, 1),
        (301, "Least", "Paid", None, -MAX_INT, 1),
    ]
    return _add_skewed_duplicates(rng, [*rows, (302, "Not", "Paid", None, None, 4)])


def _generate_log_entries(rng: random.Random) -> list[tuple]:
    entries = [
        (3 * n, _generate_employee_id(rng), *_pick(rng, ["entered", None], TIMES))
        for n in range(60)
    ]
    return [*entries, (2**40, 777, "entered", None)]


def _generate_changes(rng: random.Random) -> list[tuple]:
    ops = ["insert"] * 5 + ["update"] * 6 + ["delete"] * 5 + ["UPDATE", "", None]
    columns = [
        [*FIRST_NAMES, None],
        [*LAST_NAMES, None],
        OCCUPATIONS,
        SALARIES,
        DEPARTMENT_IDS,
    ]
    rows = []
    for change_id in rng.sample(range(-(2**61), 2**61), 250):
        change_metadata = (change_id, rng.randrange(60), *_pick(rng, TIMES, ops))
        rows.append(
            (*change_metadata, _generate_employee_id(rng), *_pick(rng, *columns))
        )
    return _add_skewed_duplicates(rng, rows)


def _generate_submissions(rng: random.Random) -> list[tuple]:
    ids = [None, *range(60, 100)]
    emails = [None, "someone@post.example", "m" * 101]
    rows = [
        (
            intake_id,
            *_pick(rng, TIMES, ids),
            *_generate_person(rng),
            *_pick(rng, BIRTH_DATES, emails),
        )
        for intake_id in rng.sample(range(1000), 120)
    ]
    return _add_skewed_duplicates(rng, rows)


def _generate_sessions(rng: random.Random) -> list[tuple]:
    timestamps = [
        utc(2026, 12, 2) + timedelta(days=days, seconds=seconds)
        for days in (-120, -90, -75, -60, -30, 0, 30)
        for seconds in (-1, 0, 1)
    ]
    rows = [
        _pick(rng, [None, *range(30)], [None, 4], [None, *timestamps])
        for _ in range(120)
    ]
    return _add_skewed_duplicates(rng, rows)
