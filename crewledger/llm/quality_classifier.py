"""Document quality scoring with a byte-level convolutional network."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, xxhash64

from crewledger.functions.columns import all_not_null
from crewledger.llm.convnet import Chunks, ConvNet, sigmoid, train
from crewledger.llm.frames import map_texts


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6_000,
    steps: int = 1_500,
) -> ConvNet:
    """Train a model to predict ``labels`` (``doc_id``, ``label`` of 0 or 1) from text alone.

    Samples the ``max_rows`` labelled documents with the lowest id hashes. Each is collected in full
    and pooled over all its chunks, as in scoring. Null ids and labels are ignored, and multiple
    labels for one id are averaged. With no labels, the model scores every text 0.5.
    """
    labels_by_id = labels.filter(all_not_null("doc_id", "label")).groupBy("doc_id")
    mean_labels = labels_by_id.agg(avg("label").alias("label"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )

    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample = deduplicated.toArrow().sort_by("doc_id")
    chunks = Chunks.of(sample["text"].cast(pa.large_binary()).combine_chunks())
    return train(chunks, sample["label"].to_numpy(), steps)


def score_quality(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add ``score``, the probability of label 1, predicted from every byte of ``text``.

    Requires no shuffle. Null and empty texts are scored as a single chunk of padding.
    """
    return map_texts(
        docs, lambda texts: [sigmoid(model.logits(Chunks.of(texts)))], "score double"
    )
