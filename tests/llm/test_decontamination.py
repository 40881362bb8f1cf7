"""Test benchmark overlap detection against a brute-force sliding-window search."""

import random
import re

import pyarrow as pa
import pytest

from crewledger.llm.decontamination import find_benchmark_text, remove_contaminated
from crewledger.llm.wu_manber import Matcher, Words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, words
from tests.support import make_df, collect_sorted_rows


def make_benchmark(spark, items):
    return make_df(spark, items, item_id="bigint", text="string")


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_overlaps_brute_force(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    doc_words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        length = min(window, len(split(item)))
        windows = [
            split(item)[i : i + length] for i in range(len(split(item)) - length + 1)
        ]
        for start in range(len(doc_words) - length + 1) if length else []:
            if doc_words[start : start + length] in windows:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("window, shard_bytes", [(10, 10**8), (6, 10**8), (6, 4000)])
def test_matches_brute_force_search(spark, window, shard_bytes):
    rng = random.Random(window)

    def generate_text(count: int) -> str:
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "_"]) for _ in range(count)
        )

    items = [(item_id, generate_text(rng.randint(4, 16))) for item_id in range(5, 30)]
    items += [items[0], (1, items[1][1]), (None, "Double Spaces")]
    items += [(2, None), (3, "?!"), (4, "école")]
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng.randint(0, 400)) for _ in range(25)],
        *dict(items).values(),
    ]
    result = find_benchmark_text(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        window=window,
        shard_bytes=shard_bytes,
    )
    expected = [
        (n, *find_overlaps_brute_force(text, items, window))
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result.drop("text")) == expected


def test_window_does_not_cross_document_boundaries():
    match_starts, _ = Matcher(pa.array(["a b c d"]), 4).find(
        Words(pa.array(["x a b", "c d", "a b c d"]))
    )
    assert match_starts.tolist() == [5]


def test_most_positions_are_skipped(monkeypatch):
    matcher = Matcher(pa.array([" ".join(words(10, seed)) for seed in range(500)]), 10)
    text = Words(pa.array([prose(20_000, 999)]))
    hashed_positions = []
    hash_words = text.hash
    monkeypatch.setattr(
        text,
        "hash",
        lambda positions, n: hashed_positions.extend(positions)
        or hash_words(positions, n),
    )
    assert matcher.find(text)[0].size == 0
    assert len(hashed_positions) < len(text) / 6


def test_removes_only_contaminated_documents(spark):
    item = " ".join(words(12, 1))
    texts = [f"{prose(100_000, 2)} {item.upper()}!", " ".join(words(9, 1)), None]
    docs = make_documents(spark, texts)
    assert collect_sorted_rows(
        remove_contaminated(docs, make_benchmark(spark, [(1, item)]))
    ) == [
        (1, texts[1]),
        (2, None),
    ]
    assert remove_contaminated(docs, make_benchmark(spark, [])).count() == 3
