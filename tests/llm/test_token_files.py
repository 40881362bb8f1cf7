"""Test that token files match the tokenizer's output for whole texts, ordered by document ID."""

from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crewledger.llm.segments import vocabulary_path
from crewledger.llm.token_files import Encoder, read_token_files, write_token_files
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    prose,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[prose(50, seed) for seed in range(20)],
    prose(60_000, 1),
    "z" * 20_000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoders(tokenizer_file):
    return Encoder(tokenizer_file.read_text("utf-8")), Tokenizer.from_file(
        str(tokenizer_file)
    )


def encode_with_reference(tokenizer_file, texts, end_id) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def read_stored_rows(spark, token_dir, **options) -> list[tuple]:
    rows = read_token_files(spark, str(token_dir), **options).collect()
    return sorted(map(tuple, rows), key=lambda row: row[1])


@pytest.mark.parametrize(
    "name, end_id",
    [("byte_bpe_50k.json", 0), ("byte_bpe_50k.json", 70_000), ("word_bpe_49k.json", 1)],
)
def test_documents_round_trip_with_corpus_offsets(spark, tmp_path, name, end_id):
    texts = TEXTS[:-1]
    with support.settings(spark, support.LARGE_TABLE_SETTINGS):
        write_token_files(
            make_documents(spark, texts), str(tmp_path), vocabulary_path(name), end_id
        )
    token_ids = encode_with_reference(vocabulary_path(name), texts, end_id)
    start_offsets = accumulate(map(len, token_ids), initial=0)
    assert read_stored_rows(spark, tmp_path) == list(
        zip(range(len(token_ids)), start_offsets, token_ids)
    )


def test_token_files_are_readable_with_numpy_memmap(spark, tmp_path, tokenizer_file):
    token_dir = tmp_path / "with space and é"
    with support.settings(spark, support.LARGE_TABLE_SETTINGS):
        write_token_files(
            make_documents(spark, TEXTS), str(token_dir), tokenizer_file, 0
        )
    tokens, end_offsets = [], []
    shards = pq.read_table(token_dir / "manifest").sort_by("shard").to_pylist()
    for shard in shards:
        assert (shard["token_base"], shard["doc_base"]) == (
            len(tokens),
            len(end_offsets),
        )
        offsets = np.memmap(token_dir / f"{shard['name']}.offsets", "<u8", "r")
        end_offsets += (offsets[1:] + len(tokens)).tolist()
        tokens += np.memmap(token_dir / f"{shard['name']}.tokens", "<u2", "r").tolist()
    token_ids = encode_with_reference(tokenizer_file, TEXTS, 0)
    assert len(shards) == 3
    assert (tokens, end_offsets) == (
        list(chain(*token_ids)),
        list(accumulate(map(len, token_ids))),
    )


def test_sorts_null_ids_first_and_keeps_duplicate_rows(spark, tmp_path, tokenizer_file):
    docs_df = make_documents_with_ids(
        spark, [(5, "a"), (None, "b"), (5, "a"), (-3, None)]
    )
    write_token_files(docs_df, str(tmp_path), tokenizer_file, 0)
    assert read_stored_rows(spark, tmp_path) == [
        (None, 0, [65, 0]),
        (-3, 2, [0]),
        (5, 3, [64, 0]),
        (5, 5, [64, 0]),
    ]
    assert read_stored_rows(spark, tmp_path, packed=True)[0][2] == bytes(
        [65, 0, 0, 0, 0, 0, 0, 0]
    )


def test_ignores_orphaned_files_and_refuses_to_overwrite(
    spark, tmp_path, tokenizer_file
):
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"half a shard")
    write_token_files(make_documents(spark, ["a"]), str(tmp_path), tokenizer_file, 0)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, ["b"]), str(tmp_path), tokenizer_file, 0
        )
    assert read_stored_rows(spark, tmp_path) == [(0, 0, [64, 0])]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab's1. \n\t  \x85\x1cé漢", max_size=25), max_size=5))
def test_encoding_by_segments_equals_encoding_whole_texts(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
