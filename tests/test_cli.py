"""Tests for running queries by name from the command line."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from crewledger.catalog import COMMANDS, QUERIES
from crewledger.cli import build_parser, run
from crewledger.sources.tables import EMPLOYEE_SALARY, LAYOFFS, PARKS_DEPARTMENTS
from tests.support import write_input_file, collect_sorted_rows, utc


def parse_cli_args(*argv):
    return build_parser().parse_args(argv)


@pytest.mark.parametrize(
    ("words", "name", "value"),
    [
        (["periodic_raise", "--factor", "1.025"], "factor", Decimal("1.025")),
        (
            ["retention_purge", "--as-of", "2027-02-01T01:00+01:00"],
            "as_of",
            utc(2027, 2, 1),
        ),
        (["period_lock", "--as-of", "2027-02-01T00:00Z"], "as_of", [utc(2027, 2, 1)]),
        (
            ["estimate_missing_counts", "--test-from", "2020-06-01"],
            "test_from",
            date(2020, 6, 1),
        ),
        (
            ["deduplicate_reports", "--keys", "company", "date"],
            "keys",
            ["company", "date"],
        ),
        (["stream_audit_inserts", "--files-per-batch", "5"], "files_per_batch", 5),
        (
            ["clean_layoffs", "--label-rules", '{"stage": {}}'],
            "label_rules",
            {"stage": {}},
        ),
    ],
)
def test_options_are_parsed_as_parameter_types(words, name, value):
    assert getattr(parse_cli_args(*words, "--input-dir", "tables"), name) == value


def test_invalid_value_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        parse_cli_args("periodic_raise", "--input-dir", "tables", "--factor", "much")
    assert "invalid decimal value" in capsys.readouterr().err


def test_every_query_has_help(capsys):
    parser = build_parser()
    for name in COMMANDS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--input-dir" in capsys.readouterr().out


def test_every_command_is_documented():
    commands_doc = (Path(__file__).parents[1] / "docs" / "commands.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", commands_doc, re.MULTILINE)) == sorted(
        COMMANDS
    )


def test_report_applies_parameter_and_leaves_catalog_unchanged(
    spark, inbox, outbox, capsys
):
    write_input_file(inbox, PARKS_DEPARTMENTS, [(1, "Pools")])
    input_dir = write_input_file(
        inbox, EMPLOYEE_SALARY, [(n, "A", "B", None, n, 1) for n in (10, 11)]
    )
    tables_before = spark.catalog.listTables()
    run(
        spark,
        parse_cli_args(
            "dept_report",
            "--input-dir",
            input_dir,
            "--threshold",
            "10",
            "--save",
            outbox,
        ),
    )
    assert collect_sorted_rows(spark.read.parquet(outbox)) == [("Pools", 2, 21, 1)]
    assert "Pools" in capsys.readouterr().out
    assert spark.catalog.listTables() == tables_before


def test_reports_saved_as_csv_can_be_reimported(spark, awkward_tables, inbox, outbox):
    save_args = ["--save", str(inbox), "--format", "csv", "--show", "0"]
    run(
        spark,
        parse_cli_args("unmeasured_layoffs", "--input-dir", awkward_tables, *save_args),
    )
    COMMANDS["collect_layoff_lines"](spark, str(inbox), outbox)
    COMMANDS["import_layoff_files"](spark, outbox, outbox)
    expected = collect_sorted_rows(QUERIES["unmeasured_layoffs"](spark, awkward_tables))
    assert collect_sorted_rows(LAYOFFS.read(spark, outbox)) == expected


def test_purge_with_output_dir_requires_as_of(spark, awkward_tables, outbox):
    purge_args = ["retention_purge", "--input-dir", awkward_tables, "--show", "0"]
    run(spark, parse_cli_args(*purge_args))
    with pytest.raises(ValueError, match="--as-of"):
        run(spark, parse_cli_args(*purge_args, "--output-dir", outbox))
    assert not Path(outbox).exists()
