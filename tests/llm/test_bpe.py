"""Test that the SQL encoder matches tiktoken and that decoding restores the original text."""

import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm import bpe
from crewledger.llm.segments import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, make_documents, prose

LONG_WORDS = [
    " " + "a" * 50_001,
    "x" + "-" * 3000,
    " " * 2000 + "end",
    "0" * 999,
    "ab" * 700 + "c" + "ab" * 700,
    "漢字" * 1500,
    "".join(random.Random(1).choices("etaoinshr", k=20_000)),
]


def load_tiktoken_encoding(rank_file) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = bpe.SPLIT_PATTERN.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def rank_file(request):
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def codecs(rank_file):
    return bpe.Codec(rank_file), load_tiktoken_encoding(rank_file)


def assert_matches_reference(codecs, texts) -> None:
    codec, reference = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text or "") for text in texts]
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text("ab'sll1. \n\t  \x85\x1cé漢😀", max_size=25), max_size=5))
def test_matches_tiktoken_on_random_texts(codecs, texts):
    assert_matches_reference(codecs, texts)


def test_matches_tiktoken_on_words_spanning_many_windows(codecs):
    assert_matches_reference(codecs, LONG_WORDS)


def test_matches_tiktoken_with_out_of_order_ranks(tmp_path):
    rng = random.Random(3)
    merged = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(40)}
    )
    rng.shuffle(merged)
    tokens = [*[bytes([byte]) for byte in range(256)], *map(str.encode, merged)]
    rank_file = tmp_path / "ranks"
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    rank_file.write_bytes(b"\n".join(lines))
    texts = [
        *merged,
        *["".join(rng.choices("ab", k=length)) for length in range(1, 600, 13)],
    ]
    assert_matches_reference(
        (bpe.Codec(rank_file), load_tiktoken_encoding(rank_file)), texts
    )


def test_dataframe_round_trip(spark, rank_file, codecs):
    texts = [*EDGE_CASE_TEXTS, prose(30_000, 1)]
    encoded = bpe.encode(make_documents(spark, texts), rank_file)
    assert collect_column(encoded, "ids") == [
        codecs[1].encode_ordinary(text or "") for text in texts
    ]
    decoded = bpe.decode(encoded.drop("text"), rank_file)
    assert collect_column(decoded, "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_decodes_known_ids_and_rejects_unknown_ids(codecs):
    codec, reference = codecs
    ids = random.Random(2).choices(range(50_000), k=500)
    decoded = codec.decode(pa.array([ids, None, []], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode_bytes(ids), b"", b""]
    with pytest.raises(ValueError, match="no id 60000"):
        codec.decode(pa.array([[1, 60_000]]))
