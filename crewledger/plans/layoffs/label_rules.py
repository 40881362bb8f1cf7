"""Suggest standardisation rules for label spellings that the existing rules do not cover.

Spellings with the same words, ignoring case, accents, word order and punctuation, share a
normalized *form*. A form is suggested as a variant of a much more frequent one if it is an
abbreviation or typo of it, or is mostly used by offices that usually report the more frequent form.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    max_by,
    md5,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from crewledger.functions.columns import most_frequent, row_hash
from crewledger.functions.text import fold, words
from crewledger.operators.joins import lookup
from crewledger.operators.spelling import one_edit_links
from crewledger.plans.layoffs.cleaning import (
    LABEL_RULES,
    LabelRules,
    normalize_spelling,
)
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import LAYOFFS

# Minimum ratio of a target label's report count to that of a variant mapped to it.
MIN_DOMINANCE = 5

# Minimum office count for usage to decide a rule, and the agreement ratio needed to accept it.
MIN_OFFICES = 5
MIN_AGREEMENT = 0.6

# Words that abbreviations leave out.
_STOP_WORDS = ["AND", "OF", "THE"]

_FORM_KEY_COLUMNS = ["column_name", "form"]


def suggest_label_rules(
    spark: SparkSession,
    input_dir: str,
    *,
    columns: Sequence[str] = ("industry", "country"),
    label_rules: LabelRules = LABEL_RULES,
) -> DataFrame:
    """Suggest new rules that map a ``variant`` spelling of an industry or country to a ``label``.

    ``evidence`` is ``same_words``, ``abbreviation``, ``typing_error`` or ``same_offices``, and
    ``reports`` is the number of rows the rule would change. ``agreement`` is the fraction of the
    variant's offices that usually use the label. No label is itself a variant.
    """
    office_counts = materialize(
        _count_spellings_by_office(LAYOFFS.read(spark, input_dir), columns)
    )
    spellings = materialize(_normalize_spellings(office_counts, label_rules))
    variants = spellings.groupBy(*_FORM_KEY_COLUMNS, "variant").agg(
        F.sum("reports").alias("reports")
    )
    forms = materialize(
        variants.groupBy(*_FORM_KEY_COLUMNS).agg(
            most_frequent("variant", "reports").alias("label"),
            F.sum("reports").alias("form_reports"),
        )
    )
    usage = materialize(_compute_office_usage(office_counts, spellings, forms))
    candidates = _find_abbreviations(spellings, forms).unionByName(_find_typos(forms))
    rules = _choose_rules(candidates, usage, forms)

    mapped = lookup(variants, rules, _FORM_KEY_COLUMNS).withColumn(
        "form", coalesce("target", "form")
    )
    suggestions = lookup(mapped, forms, _FORM_KEY_COLUMNS).filter(
        col("variant") != col("label")
    )
    evidence = coalesce("evidence", lit("same_words")).alias("evidence")
    return suggestions.select(
        "column_name", "variant", "label", evidence, "reports", "agreement"
    )


def _count_spellings_by_office(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count reports per spelling and office, where an office is a (company, location) pair."""
    company = trim("company")
    office_key = when(company != "", row_hash([fold(company), fold("location")]))
    keyed_reports = raw_df.withColumn("office", office_key)
    unpivoted = keyed_reports.unpivot(
        "office", list(columns), "column_name", "spelling"
    )
    return unpivoted.groupBy("column_name", "spelling", "office").agg(
        count("*").alias("reports")
    )


def _normalize_spellings(
    office_counts: DataFrame, label_rules: LabelRules
) -> DataFrame:
    """Map each raw spelling to its ``variant`` under the existing rules, and derive its form."""
    spellings = office_counts.groupBy("column_name", "spelling").agg(
        F.sum("reports").alias("reports")
    )
    variants = spellings.withColumn("variant", normalize_spelling(label_rules))
    form = array_join(sort_array(words("variant")), " ")
    return variants.withColumn("form", form).filter(col("form") != "")


def _find_abbreviations(spellings: DataFrame, forms: DataFrame) -> DataFrame:
    """Map the initials of multi-word spellings to the most frequent form they abbreviate."""
    content_words = F.filter(words("spelling"), lambda word: ~word.isin(_STOP_WORDS))
    initials = array_join(transform(content_words, lambda word: left(word, lit(1))), "")
    expansions = lookup(spellings, forms, _FORM_KEY_COLUMNS).select(
        "column_name",
        initials.alias("form"),
        col("form").alias("target"),
        "form_reports",
    )
    grouped = expansions.filter(length("form") > 1).groupBy(*_FORM_KEY_COLUMNS)
    targets = grouped.agg(most_frequent("target", "form_reports").alias("target"))
    return targets.withColumn("evidence", lit("abbreviation"))


def _find_typos(forms: DataFrame) -> DataFrame:
    """Find forms that are one edit away from a more frequent form."""
    # Nodes sort by descending frequency, so each form links to at least its most frequent neighbour.
    node = struct((-col("form_reports")).alias("rarity"), *_FORM_KEY_COLUMNS)
    text = concat(md5("column_name"), fold("label"))
    edges = one_edit_links(forms.select(node.alias("node"), text.alias("text")))
    variant_node = greatest("node", "other")
    target_node = least("node", "other")
    return edges.select(
        *[variant_node[name].alias(name) for name in _FORM_KEY_COLUMNS],
        target_node["form"].alias("target"),
        lit("typing_error").alias("evidence"),
    )


def _compute_office_usage(
    office_counts: DataFrame, spellings: DataFrame, forms: DataFrame
) -> DataFrame:
    """Count the offices using each form, grouped by their most frequent form (``target``).

    Each office counts once regardless of size. Offices with only one report are excluded, as
    there is nothing to compare it with.
    """
    form_lookup = lookup(
        spellings.select(*_FORM_KEY_COLUMNS, "spelling"),
        forms.drop("label"),
        _FORM_KEY_COLUMNS,
    )
    office_forms = lookup(
        office_counts.filter(isnotnull("office")),
        form_lookup,
        ["column_name", "spelling"],
        "inner",
    )
    office_keys = ["column_name", "office"]
    form_counts = office_forms.groupBy(*office_keys, "form", "form_reports").agg(
        F.sum("reports").alias("reports")
    )
    dominant_forms = form_counts.groupBy(*office_keys).agg(
        most_frequent("form", "reports", "form_reports").alias("target"),
        F.sum("reports").alias("office_reports"),
    )
    joined = form_counts.join(dominant_forms.filter("office_reports > 1"), office_keys)
    return joined.groupBy(*_FORM_KEY_COLUMNS, "target").agg(
        count("*").alias("agreeing")
    )


def _choose_rules(
    text_candidates: DataFrame, usage: DataFrame, forms: DataFrame
) -> DataFrame:
    """Select at most one ``target`` per form from the candidates that meet the thresholds."""
    usage_candidates = usage.select(
        *_FORM_KEY_COLUMNS, "target", lit("same_offices").alias("evidence")
    )
    offices_per_form = usage.groupBy(*_FORM_KEY_COLUMNS).agg(
        F.sum("agreeing").alias("offices")
    )
    form_counts = forms.drop("label")
    target_counts = form_counts.toDF("column_name", "target", "target_reports")
    candidates = (
        lookup(
            text_candidates.unionByName(usage_candidates),
            target_counts,
            ["column_name", "target"],
            "inner",
        )
        .join(form_counts, _FORM_KEY_COLUMNS)
        .join(usage, [*_FORM_KEY_COLUMNS, "target"], "left")
        .join(offices_per_form, _FORM_KEY_COLUMNS, "left")
        .withColumn("agreement", zeroifnull("agreeing") / col("offices"))
    )

    # Given enough offices, usage overrides text similarity, so Iran is not mapped to Iraq.
    is_text_match = col("evidence") != "same_offices"
    is_supported = when(
        col("offices") >= MIN_OFFICES, col("agreement") >= MIN_AGREEMENT
    )
    is_target_dominant = col("target_reports") >= MIN_DOMINANCE * col("form_reports")
    eligible = candidates.filter(
        is_target_dominant & is_supported.otherwise(is_text_match)
    )

    rule = struct("target", "evidence", "agreement")
    best_rule = max_by(
        rule, struct("target_reports", is_text_match, "evidence", "target")
    )
    rules = materialize(
        eligible.groupBy(*_FORM_KEY_COLUMNS)
        .agg(best_rule.alias("rule"))
        .select(*_FORM_KEY_COLUMNS, "rule.*")
    )
    remapped_forms = rules.select("column_name", col("form").alias("target"))
    return rules.join(remapped_forms, ["column_name", "target"], "anti")
