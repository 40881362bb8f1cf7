"""Test full-table queries on sample data against reference SQL, libraries and labels."""

import hashlib
import html
import re
import zlib
from importlib import resources
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.llm import queries
from crewledger.llm.segments import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.test_bpe import load_tiktoken_encoding
from tests.llm.test_token_files import encode_with_reference
from tests.support import assert_tables_equal, collect_sorted_rows

SECRET_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(small_sample) -> dict[str, pa.Table]:
    """Return the sample documents with edge cases appended, and the benchmark table."""
    docs = pq.read_table(f"{small_sample}/documents.parquet").sort_by("doc_id")
    edge_case_rows = [
        {"doc_id": 10**12 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(edge_case_rows, docs.schema)])
    return {
        "documents": docs,
        "benchmark": pq.read_table(f"{small_sample}/benchmark.parquet"),
    }


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in tables["documents"].to_pylist()}


@pytest.fixture(scope="module")
def corpus(tables, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_overlap, "benchmark_overlap"),
        (queries.quality_verdicts, "word_measures"),
        (queries.language_model_scores, "unigram_scores"),
    ],
)
def test_query_matches_reference_sql(spark, corpus, tables, texts, query, statement):
    held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts]
    folds = pa.table({"doc_id": list(texts), "held_out": held_out})
    with duckdb.connect() as connection:
        for name, table in {**tables, "folds": folds}.items():
            connection.register(name, table)
        sql = (
            resources.files("crewledger.llm")
            .joinpath("sql", f"{statement}.sql")
            .read_text()
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_tables_equal(
        query(spark, corpus).toArrow().select(range(expected.num_columns)), expected
    )


def test_token_file_index(spark, corpus, texts):
    token_ids = encode_with_reference(
        vocabulary_path(queries.TOKENIZER_FILE), texts.values(), 0
    )
    lengths = [len(doc_tokens) for doc_tokens in token_ids]
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(texts, accumulate(lengths, initial=0), lengths, checksums)
    assert collect_sorted_rows(queries.token_file_index(spark, corpus)) == list(
        expected
    )


def test_token_round_trip(spark, corpus, texts):
    token_ids = load_tiktoken_encoding(
        vocabulary_path(queries.RANK_FILE)
    ).encode_ordinary_batch(texts.values())
    assert collect_sorted_rows(queries.token_round_trip(spark, corpus)) == [
        (doc_id, len(doc_tokens), sha256(" ".join(map(str, doc_tokens))), sha256(text))
        for (doc_id, text), doc_tokens in zip(texts.items(), token_ids)
    ]


def test_secret_spans(spark, medium_sample):
    expected = []
    for row in (
        pq.read_table(f"{medium_sample}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        spans = sorted(
            (match.start(), match.end(), secret_type)
            for secret_type, (pattern, min_length) in SECRET_RULES.items()
            for match in re.finditer(pattern, row["text"])
            if len(match[1]) >= min_length
        )
        serialized = ",".join(
            f"{secret_type}:{start}:{end}" for start, end, secret_type in spans
        )
        expected.append(
            (
                row["doc_id"],
                *map(serialized.count, SECRET_RULES),
                sha256(serialized),
                serialized,
            )
        )
    assert collect_sorted_rows(queries.secret_spans(spark, medium_sample)) == expected
    assert sum(bool(row[-1]) for row in expected) > 5


def test_page_texts_match_sample_articles(spark, medium_sample):
    expected = []
    for page in (
        pq.read_table(f"{medium_sample}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, medium_sample)) == expected


def test_quality_scores_are_accurate_on_held_out_documents(spark, medium_sample):
    labels_df = queries.read_table(spark, medium_sample, "labels")
    rows = (
        queries.quality_scores(spark, medium_sample).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.96
    )


def test_exact_duplicates_share_class_and_have_text_removed(spark, corpus, texts):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    duplicates = {
        i: first_id_by_text[text]
        for i, text in texts.items()
        if first_id_by_text[text] != i and len(text) > 300
    }
    class_ids = dict(
        collect_sorted_rows(
            queries.duplicate_classes(spark, corpus).select("doc_id", "class_id")
        )
    )
    deduped_texts = dict(
        collect_sorted_rows(
            queries.texts_without_repeats(spark, corpus).select("doc_id", "text")
        )
    )
    assert duplicates and class_ids.keys() == deduped_texts.keys() == texts.keys()
    assert all(
        class_ids[duplicate_id] == class_ids[original_id]
        for duplicate_id, original_id in duplicates.items()
    )
    assert {deduped_texts[duplicate_id] for duplicate_id in duplicates} == {""}
