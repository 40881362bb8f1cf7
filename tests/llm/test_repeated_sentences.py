"""Test that deduplication removes exactly the sentences in previously seen spans."""

import random
import re

from crewledger.llm.repeated_sentences import SpanRule, remove_repeated_sentences
from tests.llm.corpus import (
    collect_column,
    make_documents,
    make_documents_with_ids,
    prose,
    words,
)
from tests.support import collect_sorted_rows

THREE_SENTENCES = SpanRule(sentences=3, min_words=0, enough_words=1000)


def deduplicate_spans_brute_force(texts: list[str], rule: SpanRule) -> list[list[str]]:
    seen_spans, deduped_docs = set(), []
    for text in texts:
        sentences = [
            part.split() for part in re.split(r"(?<=[.!?])\s|\n", text) if part.strip()
        ]
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(
                    word for sentence in sentences[start:end] for word in sentence
                )
                meets_minimums = (
                    end - start >= rule.sentences and len(span) >= rule.min_words
                )
                if span in seen_spans and (
                    meets_minimums or len(span) >= rule.enough_words
                ):
                    removed_indices.update(range(start, end))
                seen_spans.add(span)
        deduped_docs.append(
            [
                w
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
                for w in sentence
            ]
        )
    return deduped_docs


def test_deduplication_matches_brute_force(any_size):
    rng = random.Random(1)
    sentences = [
        " ".join(words(count, count)) + "." for count in (1, 2, 4, 7, 11, 14, 30)
    ]
    texts = [" ".join(rng.choices(sentences, k=rng.randint(0, 12))) for _ in range(80)]
    deduped_texts = collect_column(
        remove_repeated_sentences(make_documents(any_size, texts)), "text"
    )
    assert [text.split() for text in deduped_texts] == deduplicate_spans_brute_force(
        texts, SpanRule()
    )
    assert 10 < sum(
        0 < len(after) < len(before) for before, after in zip(texts, deduped_texts)
    )


def test_returns_remaining_text_and_removed_spans(spark):
    texts = [
        "One. Two!\nThree?",
        "Né. ONE.  two! Three? Stays.",
        "Intro. One. Two! Three?\nNext line.",
        "Ends so. One. Two! Three?",
        "One. Two! Four.",
        'A. B. "C." A. B. "C." D.',
        None,
    ]
    deduped_df = remove_repeated_sentences(
        make_documents(spark, texts), THREE_SENTENCES
    )
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text", "n_removed_chars")
    ) == [
        (0, "One. Two!\nThree?", 0),
        (1, "Né. Stays.", 18),
        (2, "Intro.\nNext line.", 17),
        (3, "Ends so.", 16),
        (4, "One. Two! Four.", 0),
        (5, 'A. B. "C." D.', 11),
        (6, None, 0),
    ]
    assert collect_column(deduped_df, "removed")[:2] == [[], [{"start": 4, "end": 22}]]


def test_keeps_passage_in_lowest_doc_id_with_nulls_last(spark):
    text = "One. Two. Three."
    docs_df = make_documents_with_ids(
        spark, [(None, text), (9, text), (9, text), (-4, text), (-4, text)]
    )
    deduped_df = remove_repeated_sentences(docs_df, THREE_SENTENCES).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(deduped_df) == [
        (None, ""),
        (-4, text),
        (-4, text),
        (9, ""),
        (9, ""),
    ]


def test_deduplicates_passage_starting_mid_sentence_in_long_text(spark):
    passage = prose(70, 1)
    long_prefix = prose(100_000, 2)
    texts = [
        f"As they say {passage} and so on.",
        f"{long_prefix} Quoting {passage} here.",
        prose(500, 3),
    ]
    original, deduped, unrelated = collect_column(
        remove_repeated_sentences(make_documents(spark, texts)), "text"
    )
    assert (original, unrelated) == (texts[0], texts[2])
    assert (
        deduped.split()
        == f"{long_prefix} Quoting {passage.split('.')[0]}. here.".split()
    )
