"""Test every operator and stage with nulls, duplicates, column name conflicts and empty tables."""

import pytest
from pyspark.sql.functions import col, create_map, lit

from corpus_pipeline import STAGES
from crewledger.llm import bpe
from crewledger.llm.decontamination import find_benchmark_text
from crewledger.llm.language_model import fit_language_model, score_documents
from crewledger.llm.line_rules import apply_quality_rules
from crewledger.llm.main_text import extract_main_text
from crewledger.llm.near_duplicates import near_duplicate_classes
from crewledger.llm.quality_classifier import fit_quality_model, score_quality
from crewledger.llm.queries import RANK_FILE, TOKENIZER_FILE
from crewledger.llm.repeated_sentences import remove_repeated_sentences
from crewledger.llm.secret_labels import build_seed_findings
from crewledger.llm.secret_scan import find_secrets, fit_secret_model
from crewledger.llm.segments import vocabulary_path
from crewledger.llm.token_files import read_token_files, write_token_files
from crewledger.sources.scratch import materialize, create_scratch_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import make_df, collect_sorted_rows, run_selected

CONFLICTING_COLUMNS = """
    again base_failed bucket buckets chunks class_id component content count decoded findings first
    gain hash hit_words host ids items kept key label line lines n_tokens n_words node order other
    rare removed row score size spans start stays_once stop input_0
    """.split()
PASSTHROUGH_COLUMN = "a.dotted name"


def stored_as_tokens(docs):
    scratch_dir = create_scratch_dir(docs.sparkSession)
    write_token_files(docs, scratch_dir, vocabulary_path(TOKENIZER_FILE), 0)
    return read_token_files(docs.sparkSession, scratch_dir)


def scored_for_quality(docs):
    labels = docs.withColumn("label", col("doc_id") % 2)
    return score_quality(docs, fit_quality_model(docs, labels, steps=3))


def searched_for_itself(docs):
    return find_benchmark_text(docs, docs.withColumnRenamed("doc_id", "item_id"))


COLUMN_ADDING_OPERATORS = {
    "quality classifier": scored_for_quality,
    "main text": lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
    "secrets": lambda docs: find_secrets(
        docs, fit_secret_model(build_seed_findings(docs), steps=3)
    ),
    "repeated sentences": remove_repeated_sentences,
    "encoding": lambda docs: bpe.encode_and_decode(docs, vocabulary_path(RANK_FILE)),
    "quality rules": apply_quality_rules,
    "decontamination": searched_for_itself,
}
OPERATORS = COLUMN_ADDING_OPERATORS | {
    "token files": stored_as_tokens,
    "near duplicates": near_duplicate_classes,
    "language model": lambda docs: score_documents(docs, fit_language_model(docs)),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [*EDGE_CASE_TEXTS, prose(150_000, 1), "w" * 300_000]
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)]
    rows += [
        (None,) * 5,
        (None, prose(40, 2), None, None, None),
        (30, prose(40, 3), "en", None, 0),
    ]
    rows += [(31, prose(40, 4), "en", "web", 0)] * 3 + [
        (31, prose(40, 5), "de", "web", 0)
    ]
    column_types = {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    docs = make_df(spark, rows, **column_types, n_chars="bigint").repartition(3)
    extra_cols = dict.fromkeys(
        [*CONFLICTING_COLUMNS, PASSTHROUGH_COLUMN], create_map(lit("mine"), lit(1))
    )
    return materialize(docs.withColumns(extra_cols))


@pytest.fixture(scope="module")
def operator_results(request, odd_docs):
    input_dfs = odd_docs, odd_docs.limit(0)
    return run_selected(
        request, lambda name: [OPERATORS[name](df).toArrow() for df in input_dfs]
    )


@pytest.fixture(scope="module")
def stage_results(request, spark, odd_docs, small_sample):
    def run_stage(name):
        stage = dict(STAGES)[name]
        input_dfs = (odd_docs, odd_docs.limit(0))
        return [stage(spark, docs, small_sample).toArrow() for docs in input_dfs]

    return run_selected(request, run_stage)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(operator_results, odd_docs, name):
    result, empty_result = operator_results[name].result()
    assert collect_sorted_rows(result.select(["doc_id"])) == collect_sorted_rows(
        odd_docs.select("doc_id")
    )
    assert len(set(result.column_names)) == result.num_columns
    assert (empty_result.num_rows, empty_result.schema.types) == (
        0,
        result.schema.types,
    )
    if name in COLUMN_ADDING_OPERATORS:
        assert (
            result[PASSTHROUGH_COLUMN].to_pylist() == [[("mine", 1)]] * result.num_rows
        )


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality_rules", 7),
        ("near_dedup", 14),
        ("decontamination", 20),
        ("secret_scan", 20),
        ("bpe_encoding", 20),
    ],
)
def test_stage_preserves_input_columns(stage_results, odd_docs, name, n_rows):
    result, empty_result = stage_results[name].result()
    assert (result.num_rows, empty_result.num_rows) == (n_rows, 0)
    if name == "bpe_encoding":
        assert all(result["round_trips"].to_pylist())
    else:
        assert result.column_names == empty_result.column_names == odd_docs.columns
        assert all(
            result[column].to_pylist() == [[("mine", 1)]] * n_rows
            for column in CONFLICTING_COLUMNS
        )
