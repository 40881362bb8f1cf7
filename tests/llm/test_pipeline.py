"""Test that the final output reflects every stage and that an interrupted pipeline run resumes."""

import pytest

import corpus_pipeline
from crewledger.llm.queries import RANK_FILE
from crewledger.llm.segments import vocabulary_path
from tests.llm.corpus import prose, words
from tests.llm.test_bpe import load_tiktoken_encoding
from tests.support import make_df, collect_sorted_rows, stored

FOOTER = "Read more on our site."
QUESTION = " ".join(words(15, 50))
CLEAN = [prose(150, seed) for seed in range(7)]

# The password is a dummy value for this test.
TEXTS = [
    *[f"{text}\n{FOOTER}" for text in CLEAN],
    "Too short.",
    "again and " * 100,
    CLEAN[0],
    f"{CLEAN[1]} One more remark.",
    f"{prose(100, 20)} {QUESTION}",
    f"{prose(100, 21)} password=madeup123 here",
]


def test_pipeline_resumes_after_interruption_and_outputs_token_ids(
    spark, inbox, outbox, monkeypatch
):
    rows = [(doc_id, text, "web", len(text)) for doc_id, text in enumerate(TEXTS)]
    docs = make_df(
        spark, rows, doc_id="bigint", text="string", source="string", n_chars="bigint"
    )
    docs.write.parquet(f"{inbox}/documents.parquet")
    benchmark = make_df(spark, [(1, QUESTION)], item_id="bigint", text="string")
    benchmark.write.parquet(f"{inbox}/benchmark.parquet")

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    stage_names = [name for name, _ in stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stage_names[2], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(inbox), outbox)
    completed_stages = [(name, interrupt) for name in stage_names[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    result = corpus_pipeline.run(spark, str(inbox), outbox)

    expected_texts = dict(enumerate(CLEAN)) | {
        12: f"{prose(100, 21)} password=[SECRET] here"
    }
    encode = load_tiktoken_encoding(vocabulary_path(RANK_FILE)).encode_ordinary
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_chars", "ids", "round_trips")
    ) == [
        (doc_id, text, len(text), encode(text), True)
        for doc_id, text in expected_texts.items()
    ]
    assert [stored(spark, outbox, name).latest().count() for name in stage_names] == [
        11,
        9,
        8,
        8,
        8,
    ]
