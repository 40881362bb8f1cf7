"""Tests for suggested label standardisation rules. The misspelt labels are synthetic."""

from crewledger.plans.layoffs.cleaning import LABEL_RULES, clean_layoffs
from crewledger.plans.layoffs.label_rules import suggest_label_rules
from crewledger.sources.tables import LAYOFFS
from tests.support import write_input_file, collect_sorted_rows


def make_office_reports(column, num_companies, *labels):
    """Build one report per label for each of ``num_companies`` companies."""
    companies = [f"{labels[-1]} {n}" for n in range(num_companies)]
    return [
        {"company": company, column: label} for company in companies for label in labels
    ]


def test_suggests_rules_for_each_evidence_type_without_false_positives(any_size, inbox):
    reports = [
        *make_office_reports("country", 60, "United Kingdom", "United Kingdom"),
        *make_office_reports("country", 1, "UK"),
        *make_office_reports("country", 1, "kingdom, united"),
        *make_office_reports("country", 60, "Iraq", "Iraq"),
        *make_office_reports("country", 6, "Iran", "Iran"),
        *make_office_reports("industry", 60, "Medical", "Medical"),
        *make_office_reports("industry", 6, "Medical", "Medical", "Healthcare"),
        *make_office_reports("industry", 2, "Medical", "Medical", "Fitness"),
        *make_office_reports("industry", 1, "Medicl"),
        *make_office_reports("industry", 1, "Irak"),
        *make_office_reports("industry", 3, "", " "),
    ]
    rules_df = suggest_label_rules(any_size, write_input_file(inbox, LAYOFFS, reports))
    assert collect_sorted_rows(rules_df) == [
        ("country", "UK", "United Kingdom", "abbreviation", 1, None),
        ("country", "kingdom, united", "United Kingdom", "same_words", 1, None),
        ("industry", "Healthcare", "Medical", "same_offices", 6, 1.0),
        ("industry", "Medicl", "Medical", "typing_error", 1, None),
    ]


def test_cleaning_with_suggested_rules_replaces_label_variants(spark, small_sample):
    suggested_rules = suggest_label_rules(spark, small_sample).collect()
    label_map = {rule.variant: rule.label for rule in suggested_rules}
    assert label_map["USA"] == label_map["States, United"] == "United States"
    assert not label_map.keys() & {
        *label_map.values(),
        "United Kingdom",
        "India",
        "Indonesia",
    }

    rules = {column: dict(patterns) for column, patterns in LABEL_RULES.items()}
    for rule in suggested_rules:
        rules[rule.column_name][rule.variant] = rule.label
    cleaned_df = clean_layoffs(spark, small_sample, label_rules=rules)[
        "industry", "country"
    ]
    assert (
        not {label for row in cleaned_df.collect() for label in row} & label_map.keys()
    )
