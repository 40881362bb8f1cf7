"""Queries that apply each operator to a full table and return one summary row per document.

``input_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from crewledger.llm import bpe
from crewledger.llm.decontamination import find_benchmark_text
from crewledger.llm.language_model import fit_language_model, score_documents
from crewledger.llm.line_rules import apply_quality_rules
from crewledger.llm.main_text import extract_main_text
from crewledger.llm.near_duplicates import near_duplicate_classes
from crewledger.llm.quality_classifier import fit_quality_model, score_quality
from crewledger.llm.repeated_sentences import remove_repeated_sentences
from crewledger.llm.secret_labels import build_seed_findings
from crewledger.llm.secret_patterns import RULES
from crewledger.llm.secret_scan import find_secrets, fit_secret_model
from crewledger.llm.segments import vocabulary_path
from crewledger.llm.token_files import read_token_files, write_token_files
from crewledger.sources import files
from crewledger.sources.scratch import create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(files.join(input_dir, f"{name}.parquet"))


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's quality score. A quarter are ``held_out`` for model evaluation."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _is_held_out(folds=4)
    labels = read_table(spark, input_dir, "labels").filter(~held_out)
    model = fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_file_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum.

    Every document ends with token id 0. ``output_dir`` defaults to a scratch directory.
    """
    token_dir = output_dir or create_scratch_dir(spark)
    docs = read_table(spark, input_dir, "documents")
    write_token_files(
        docs, token_dir, vocabulary_path(TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    return read_token_files(spark, token_dir, packed=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_table(spark, input_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, input_dir, "documents"))


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secret locations as ``kind:start:end``, without exposing the values.

    The counts and ``base_sha256`` cover only the fixed rules, so they are comparable across models.
    """
    docs = read_table(spark, input_dir, "documents")
    scanned = find_secrets(docs, fit_secret_model(build_seed_findings(docs)))
    rule_kinds = [rule.kind for rule in RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        sha2(format_spans(filter_findings(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def texts_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus and return the texts and removed ranges."""
    cleaned = remove_repeated_sentences(read_table(spark, input_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_chars", "removed")


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    tokenized = bpe.encode_and_decode(docs, vocabulary_path(RANK_FILE, tokenizer_dir))
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's measures under the quality rules, and whether they keep it."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "source", "text")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(docs).select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_lines_removed", "n_words_left"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_text(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability. A seventh are ``held_out`` from training."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _is_held_out(folds: int) -> Column:
    """Flag the documents in one of ``folds`` deterministic folds. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
