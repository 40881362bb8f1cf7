"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the output of the previous stage, and the input directory.
All stages except the last preserve their input columns, and recompute ``n_chars`` if they modify
``text``. Empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from crewledger.llm import bpe
from crewledger.llm.decontamination import remove_contaminated
from crewledger.llm.line_rules import apply_quality_rules
from crewledger.llm.near_duplicates import drop_near_duplicates
from crewledger.llm.queries import RANK_FILE, read_table
from crewledger.llm.secret_labels import build_seed_findings
from crewledger.llm.secret_scan import fit_secret_model, redact_secrets
from crewledger.llm.segments import vocabulary_path
from crewledger.session import build_session
from crewledger.sources.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy texts."""
    flagged_df = apply_quality_rules(
        docs.select(struct("*").alias("row"), "source", "text")
    )
    passed_df = flagged_df.filter("kept").select(
        col("row").withField("text", col("text")).alias("row")
    )
    return _update_char_count(passed_df.select("row.*"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are retained."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and null text remains null."""
    return _update_char_count(
        redact_secrets(docs, fit_secret_model(build_seed_findings(docs)))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode back to the text)."""
    encoded_df = bpe.encode_and_decode(docs, vocabulary_path(RANK_FILE))
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    check_columns = {"n_tokens": size("ids").cast("long"), "round_trips": round_trips}
    return encoded_df.withColumns(check_columns).drop("decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Output goes to ``output_dir``, one directory per stage, or to scratch space if it is omitted.
    An interrupted run resumes from its last checkpoint, so a new corpus needs a new ``output_dir``.
    """
    workspace = Workspace(spark, sf_dir, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.stored(name).write_once(
            name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.input_dir, options.output_dir)
