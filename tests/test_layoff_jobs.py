"""Tests for importing, cleaning and merging layoff reports, with hand-computed expected results."""

import unicodedata
from datetime import date

import pytest
from pyspark.errors import PySparkException

from crewledger.plans.changes.one_off import create_table
from crewledger.plans.layoffs.archive import upsert_layoff_archive
from crewledger.plans.layoffs.cleaning import clean_layoffs
from crewledger.plans.layoffs.corrections import correct_layoff_archive
from crewledger.plans.layoffs.exploration import company_totals
from crewledger.plans.layoffs.importing import (
    HEADER,
    collect_layoff_lines,
    import_layoff_files,
)
from crewledger.plans.layoffs.inspection import company_lookup
from crewledger.plans.layoffs.publishing import (
    PUBLISHED_REPORTS,
    ingest_layoff_delivery,
    publish_layoff_reports,
)
from crewledger.sources.tables import LAYOFF_ARCHIVE, LAYOFF_LINES, LAYOFFS
from tests.support import (
    list_parquet_files,
    write_input_file,
    count_parquet_rows,
    collect_sorted_rows,
    settings,
    stored,
)


def report(company, **values):
    return {"company": company, "location": "Vorpol", "total_laid_off": 1, **values}


def write_input_lines(input_dir, lines):
    return write_input_file(
        input_dir,
        LAYOFF_LINES,
        [(n, "a.csv", n, line) for n, line in enumerate(lines, 1)],
    )


def test_cleaning_steps_run_in_expected_order(spark, inbox):
    reports = [
        report("Café", industry="crypto exchange"),
        report("CAFE", industry="crypto exchange"),
        report(" Padded", industry=" "),
        report("Padded", industry=" "),
        report("Lender", industry="Retail"),
        report("LENDER ", industry="Media", total_laid_off=None),
        report("lender", industry=""),
        report(None, industry="Food"),
        report(None, industry=None),
    ]
    cleaned_df = clean_layoffs(spark, write_input_file(inbox, LAYOFFS, reports))
    assert collect_sorted_rows(cleaned_df["company", "industry"]) == [
        (None, None),
        (None, "Food"),
        ("CAFE", "Crypto"),
        ("Lender", "Retail"),
        ("Padded", " "),
        ("Padded", " "),
        ("lender", "Media"),
    ]


def test_unparseable_dates_are_reported_with_raw_text(spark, inbox, outbox):
    raw_dates = {"a": "2/7/2021", "b": "2/30/2021", "c": "", "d": None}
    input_dir = write_input_file(
        inbox, LAYOFFS, [report(name, date=text) for name, text in raw_dates.items()]
    )
    cleaned_df = clean_layoffs(spark, input_dir, outbox)
    assert collect_sorted_rows(cleaned_df.select("date")) == [
        (None,),
        (None,),
        (None,),
        (date(2021, 2, 7),),
    ]
    unparseable_df = stored(spark, outbox, "layoffs_unreadable_dates").latest()
    assert collect_sorted_rows(unparseable_df["company", "date_text"]) == [
        ("b", "2/30/2021"),
        ("c", ""),
    ]


def test_cleaning_reruns_when_input_or_rules_change(spark, inbox, outbox):
    input_dir = write_input_file(inbox, LAYOFFS, [report("a", country="USA")])
    assert clean_layoffs(spark, input_dir, outbox).count() == 1
    write_input_file(inbox, LAYOFFS, [report("b", country="usa")])
    assert collect_sorted_rows(
        clean_layoffs(spark, input_dir, outbox).select("country")
    ) == [("USA",), ("usa",)]
    rules = {"country": {"usa": "United States"}}
    cleaned_df = clean_layoffs(spark, input_dir, outbox, label_rules=rules)
    assert collect_sorted_rows(cleaned_df.select("country")) == [("United States",)] * 2


def test_malformed_lines_are_quarantined_with_rejection_reason(spark, inbox, outbox):
    # Synthetic lines, most of them intentionally malformed.
    lines = [
        HEADER,
        '"A ""B"", C",,NULL,,0.1,x,"NULL",y,-3',
        None,
        'a,"b',
        "a,b",
        ",,,1.5,,,,,",
    ]
    import_layoff_files(spark, write_input_lines(inbox, lines), outbox)
    assert collect_sorted_rows(LAYOFFS.read(spark, outbox)) == [
        ('A "B", C', "", None, None, "0.1", "x", None, "y", -3)
    ]
    assert collect_sorted_rows(
        stored(spark, outbox, "rejected_layoff_lines").latest().drop("line_id")
    ) == [
        ("a.csv", 3, None, "no_text"),
        ("a.csv", 4, 'a,"b', "bad_quoting"),
        ("a.csv", 5, "a,b", "wrong_field_count"),
        ("a.csv", 6, ",,,1.5,,,,,", "total_laid_off:bad_int"),
    ]


def test_lines_are_numbered_across_file_splits_then_imported_and_cleaned(
    spark, inbox, outbox
):
    records = [f"Firm {n},,,{n},,1/2/2023,,," for n in range(300)]
    files = {"a.csv": [HEADER, *records], "b.csv": [""]}
    inbox.mkdir()
    for name, lines in {**files, "notes.txt": ["not a delivery"]}.items():
        (inbox / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = collect_layoff_lines(spark, str(inbox), outbox)
    numbered_lines = [
        (name, n, line) for name in files for n, line in enumerate(files[name], 1)
    ]
    assert collect_sorted_rows(lines_df) == [
        (line_id, *line) for line_id, line in enumerate(numbered_lines, 1)
    ]

    import_layoff_files(spark, outbox, outbox)
    assert clean_layoffs(spark, outbox, outbox).count() == 300


def test_upsert_skips_replayed_batch_even_after_later_batch(spark, tmp_path, outbox):
    day = date(2021, 2, 7)
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    archive_rows = [
        report("ACME", date=day),
        report("Acmé", date=day),
        report("Acme", date=None),
    ]
    write_input_file(first_dir, LAYOFF_ARCHIVE, archive_rows)
    write_input_file(
        first_dir,
        LAYOFFS,
        [report("Acme", date="2/7/2021", total_laid_off=10), report("Acme")],
    )
    write_input_file(
        second_dir, LAYOFFS, [report("acme", date="02/07/2021", total_laid_off=100)]
    )

    for batch_dir in (first_dir, first_dir, second_dir, first_dir):
        upsert_layoff_archive(spark, str(batch_dir), outbox)

    assert collect_sorted_rows(company_totals(spark, outbox)) == [("Acme", 102)]
    merges_df = stored(spark, outbox, "layoff_archive_merges").all_parts()
    assert collect_sorted_rows(
        merges_df["rows_kept", "rows_replaced", "rows_added"]
    ) == [(1, 2, 2), (2, 1, 1)]


def test_upsert_fails_before_writing_when_archive_is_missing(spark, inbox, tmp_path):
    with pytest.raises(FileNotFoundError):
        upsert_layoff_archive(
            spark,
            write_input_file(inbox, LAYOFFS, [report("a")]),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_published_reports_match_query_results(spark, awkward_tables, outbox):
    publish_layoff_reports(spark, awkward_tables, outbox)
    for report_fn in PUBLISHED_REPORTS:
        published_df = stored(spark, outbox, f"reports/{report_fn.__name__}").latest()
        assert collect_sorted_rows(published_df) == collect_sorted_rows(
            report_fn(spark, awkward_tables)
        )


def test_reports_fall_back_to_cleaned_table_without_archive(spark, inbox, outbox):
    clean_layoffs(
        spark,
        write_input_file(inbox, LAYOFFS, [report(" Acme"), report("ACMÉ")]),
        outbox,
    )
    assert collect_sorted_rows(company_totals(spark, outbox)) == [("ACMÉ", 2)]


def test_ingests_two_batches_into_new_archive_and_publishes_reports(
    spark, tmp_path, outbox
):
    # Synthetic lines; the last one is intentionally truncated.
    batches = [
        [
            "Acme,Vorpol,,5,,2/7/2021,,,",
            "ACME,Vorpol,,5,,2/7/2021,,,",
            "Bolt,,,7,,TBD,,,",
        ],
        [HEADER, "Acmé ,Vorpol,,50,,02/07/2021,,,", "Bolt,,,9"],
    ]
    for batch_id, lines in enumerate(batches):
        input_dir = write_input_lines(tmp_path / str(batch_id), lines)
        create_table(spark, input_dir, outbox, table="layoff_archive")
        ingest_layoff_delivery(spark, input_dir, outbox)
    totals_df = stored(spark, outbox, "reports/company_totals").latest()
    assert collect_sorted_rows(totals_df) == [("Acmé", 50), ("Bolt", 7)]


def test_reports_can_select_cleaned_table_when_archive_exists(spark, inbox):
    write_input_file(inbox, LAYOFF_ARCHIVE, [report("Old")])
    data_dir = write_input_file(inbox, LAYOFFS, [report("New")])
    clean_layoffs(spark, data_dir, data_dir)
    assert collect_sorted_rows(company_totals(spark, data_dir)) == [("Old", 1)]
    assert collect_sorted_rows(
        company_totals(spark, data_dir, table="layoffs_clean")
    ) == [("New", 1)]


def test_new_label_rules_do_not_duplicate_undated_report(spark, inbox, outbox):
    write_input_file(inbox, LAYOFF_ARCHIVE, [])
    input_dir = write_input_file(inbox, LAYOFFS, [report("Acme", country="usa")])
    upsert_layoff_archive(spark, input_dir, outbox)
    rules = {"country": {"usa": "United States"}}
    assert (
        upsert_layoff_archive(spark, input_dir, outbox, label_rules=rules).count() == 1
    )


def test_upsert_and_correction_rewrite_only_affected_month_partitions(
    spark, inbox, outbox
):
    months = [date(2021, month, 1) for month in range(1, 13)]
    write_input_file(
        inbox,
        LAYOFF_ARCHIVE,
        [report(name, date=day) for day in months for name in "AB"],
    )
    upsert_layoff_archive(spark, write_input_file(inbox, LAYOFFS, []), outbox)
    archive_dir = f"{outbox}/layoff_archive"

    files_before = list_parquet_files(archive_dir)
    write_input_file(inbox, LAYOFFS, [report("a", date="3/1/2021", total_laid_off=100)])
    upsert_layoff_archive(spark, str(inbox), outbox)
    delete_statements = [{"delete": "company = 'b' AND month(date) = 7"}]
    correct_layoff_archive(spark, str(inbox), outbox, statements=delete_statements)

    assert (
        files_before < list_parquet_files(archive_dir)
        and count_parquet_rows(list_parquet_files(archive_dir) - files_before) == 2 + 1
    )
    assert collect_sorted_rows(company_totals(spark, outbox)) == [("A", 111), ("B", 11)]


def test_corrections_apply_sequentially_and_record_affected_row_counts(
    spark, inbox, outbox
):
    input_dir = write_input_file(
        inbox, LAYOFFS, [report("Acmé"), report("ACME"), report("Bolt"), report(None)]
    )
    statements = [
        {"where": "company = 'acme'", "set": {"company": "'ACME'"}},
        {
            "where": "company NOT LIKE 'á%'",
            "set": {"total_laid_off": "total_laid_off + 1"},
        },
        {"delete": "total_laid_off = 2"},
        {"delete": "total_laid_off > 1"},
    ]
    for _ in range(2):
        corrected_df = correct_layoff_archive(
            spark, input_dir, outbox, table="layoffs", statements=statements
        )
    assert collect_sorted_rows(corrected_df.select("company")) == [
        (None,),
        ("ACME",),
        ("ACME",),
    ]
    counts_df = stored(spark, outbox, "layoff_corrections").all_parts()
    assert collect_sorted_rows(counts_df) == [(1, 1), (2, 1), (3, 1), (4, 0)]

    failing_statements = [
        statements[2],
        {"where": "true", "set": {"total_laid_off": "company"}},
    ]
    with pytest.raises(PySparkException):
        correct_layoff_archive(
            spark, input_dir, outbox, table="layoffs", statements=failing_statements
        )
    assert collect_sorted_rows(LAYOFFS.read(spark, outbox)) == collect_sorted_rows(
        corrected_df
    )


@pytest.mark.parametrize(
    "name, other", [("한국", "한강"), ("\u095bरा", "\u095bरी"), ("Край", "Краи")]
)
def test_company_lookup_matches_composed_and_decomposed_unicode(
    spark, inbox, name, other
):
    spellings = [name, unicodedata.normalize("NFD", name)]
    input_dir = write_input_file(inbox, LAYOFFS, map(report, [*spellings, other]))
    matches_df = company_lookup(spark, input_dir, name=name)
    assert {row.company for row in matches_df.collect()} == set(spellings)
