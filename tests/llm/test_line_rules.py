"""Test per-host boilerplate line removal and rejection of documents with too little text left."""

from crewledger.llm.line_rules import apply_quality_rules
from tests.llm.corpus import collect_column, words
from tests.support import make_df, collect_sorted_rows

FOOTER = "Copyright 2031, The Gazette. All rights reserved."


def make_line(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def make_documents_with_source(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return make_df(
        spark, rows_with_ids, doc_id="bigint", source="string", text="string"
    ).repartition(3)


def test_counts_normalized_lines_per_host(any_size):
    footer_variants = [
        FOOTER,
        FOOTER.upper(),
        " copyright 1999 the gazette - all rights reserved\r",
    ]
    bodies = [make_line(30, seed) for seed in range(17)]
    hosts = ["gazette"] * 6 + [None] * 6 + ["mirror"] * 5
    texts = [
        f"{footer_variants[n % 3]}\n{body}\n\n---\n{FOOTER}"
        for n, body in enumerate(bodies)
    ]
    result = apply_quality_rules(
        make_documents_with_source(any_size, zip(hosts, texts))
    )
    assert (
        collect_column(result, "text")
        == [f"{body}\n\n---" for body in bodies[:12]] + texts[12:]
    )
    assert collect_column(result, "n_lines_removed") == [2] * 12 + [0] * 5
    assert all(collect_column(result, "kept"))


def test_line_frequency_threshold_scales_with_host_size(spark):
    docs = make_documents_with_source(
        spark,
        [("big", make_line(25, n) + f"\n{FOOTER}" * (n < 10)) for n in range(100)],
    )
    assert (
        sum(collect_column(apply_quality_rules(docs, max_share=0.1), "n_lines_removed"))
        == 0
    )
    assert (
        sum(
            collect_column(apply_quality_rules(docs, max_share=0.09), "n_lines_removed")
        )
        == 10
    )


def test_removes_section_boilerplate_regardless_of_host_size(any_size):
    bodies = [
        make_line(25, n) + "\nOnly five have this" * (10 <= n < 15) for n in range(1500)
    ]
    texts = [body + f"\n{FOOTER}" * (n < 6) for n, body in enumerate(bodies)]
    docs = make_documents_with_source(
        any_size, [*[("big", text) for text in texts], ("other", texts[0])]
    )
    assert collect_column(apply_quality_rules(docs), "text") == [*bodies, texts[0]]


def test_exact_duplicates_do_not_trigger_line_removal(spark):
    result = apply_quality_rules(
        make_documents_with_source(spark, [("a", make_line(30, 1))] * 50)
    )
    assert set(collect_sorted_rows(result.select("text", "kept"))) == {
        (make_line(30, 1), True)
    }


def test_rejects_documents_with_too_little_remaining_text(spark):
    notice = make_line(70, 0)
    short_notice = make_line(10, 1)
    texts = [
        f"{notice}\n{make_line(n_words, 10 + n_words)}"
        for n_words in (0, 19, 20, 29, 30, 200)
    ]
    texts += [
        f"{short_notice}\n{make_line(n_words, 500 + n_words)}"
        for n_words in (19, 20, 21, 22, 23, 24)
    ]
    result = apply_quality_rules(
        make_documents_with_source(spark, [("a", text) for text in texts])
    )
    assert not any(collect_column(result, "base_failed"))
    assert (
        collect_column(result, "kept")
        == [False] * 4 + [True] * 2 + [False] + [True] * 5
    )


def test_metrics_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    texts = [
        None,
        "é#  <b>\n\n \n\né#  <b>\né# <b>",
        f"{eight_words} x {eight_words} y",
        "z " * 9,
        "z " * 8,
    ]
    texts += [
        f"{eight_words} i {make_line(42, 1)} {eight_words} i",
        f"{eight_words} i {make_line(41, 1)} {eight_words} i",
    ]
    result = apply_quality_rules(
        make_documents_with_source(spark, [("a", text) for text in texts])
    )
    metric_cols = [
        "n_words",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert collect_sorted_rows(result.select("doc_id", *metric_cols)) == [
        (0, 0, 0, 0, 0, True, False),
        (1, 6, 9, 1, 0, True, False),
        (2, 18, 0, 0, 16, True, False),
        (3, 9, 0, 0, 9, True, False),
        (4, 8, 0, 0, 0, True, False),
        (5, 60, 0, 0, 18, False, True),
        (6, 59, 0, 0, 18, True, False),
    ]
    assert collect_column(result, "word_chars")[:3] == [0, 15, 18]
    assert collect_column(result, "text") == texts
