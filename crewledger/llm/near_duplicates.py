"""Near-duplicate clustering: ProbMinHash LSH finds candidates, and exact similarity verifies them.

Each distinct text is a graph node, so exact duplicates add no comparisons. All similar members of
a bucket end up connected without enumerating every pair, using three steps:

1. Compare every member with one pivot. This merges most duplicate groups into one component.
2. Rebucket the members of buckets that still span several components by their rarest shingles
   (prefix filtering). The overlap of two texts is bounded by their *tails*: their rarest shared
   shingle and all more frequent ones. Prune members whose tail weight cannot reach the threshold,
   including texts that only share a passage, and compare the rest with the highest-weight member.
3. Compare each member outside the bucket's largest component with all remaining candidates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from crewledger.llm.arrays import to_list_array, offsets_to_group_ids
from crewledger.llm.frames import (
    attach_lookup,
    map_texts,
    ship_package,
    text_fingerprint,
    temp_column_name,
)
from crewledger.llm.probminhash import Shingles, compute_band_keys, probability_jaccard
from crewledger.operators.components import connected_components
from crewledger.operators.joins import KeyedTable, Lookup, lookup
from crewledger.sources.scratch import materialize

# Session config for the approximate number of edges, coalesced from small files, a task contracts.
LOCAL_LINKS_SETTING = "spark.crewledger.localLinks"
DEFAULT_LOCAL_LINKS = 1_000_000

_MEMBERS_PER_TILE = 500
_ROUNDING = 1e-9

# A tail's weight is one unit per shingle plus a surplus from repeated shingles.
# This upper bound is used for texts whose tail has not been computed yet.
_UNBOUNDED_TAIL = {"weight": 1.0, "shingles": 2**31, "unit": 0.0, "surplus": 1.0}


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the similarity of their count-weighted shingles is at least ``threshold``.

    With the default bands, a pair at the threshold shares a bucket with 99.994% probability.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6

    def in_reach(self, tail: Column, other_tail: Column) -> Column:
        """Return whether two texts whose overlap is bounded by these tails can meet the threshold.

        With shared weights a and b, similarity is at most 1 / (1/a + 1/b - 1). The predicate is
        monotonic: increasing a field of either tail never turns it false.
        """

        def max_shared_weight(left: Column, right: Column) -> Column:
            return least(left.weight, left.surplus + left.unit * right.shingles)

        inverse_bound = (
            1 / max_shared_weight(tail, other_tail)
            + 1 / max_shared_weight(other_tail, tail)
            - 1
        )
        return inverse_bound <= 1 / self.threshold + _ROUNDING


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """For each row, its ``doc_id``, the ``class_id`` of its near duplicates and the ``class_size``.

    A class is all documents joined by chains of links, named by its smallest id, or null if none
    has one. Words are split at ASCII white space and match ignoring ASCII case. A text shorter than
    a shingle is linked only to the same words, so all null and blank texts form one class.
    """
    assignments = _assign_components(docs, likeness)
    class_size = F.count("*").alias("class_size")
    classes = assignments.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), class_size
    )
    return lookup(
        assignments, classes.filter(col("class_size") > 1), ["component"]
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each of the ``near_duplicate_classes``."""
    row_counts = (
        _assign_components(docs, likeness)
        .groupBy("component", "doc_id", "node")
        .count()
    )
    canonical = F.min(struct(isnull("doc_id"), "doc_id", "node")).alias("first")
    classes = row_counts.groupBy("component").agg(
        canonical, F.sum("count").alias("size")
    )
    duplicates = lookup(
        row_counts, classes.filter(col("size") > 1), ["component"], "inner"
    )

    row_key = xxhash64("doc_id", "node")
    is_canonical = row_key == xxhash64("first.doc_id", "first.node")
    dedup_targets = duplicates.filter(~is_canonical | (col("count") > 1))
    dedup_targets = materialize(
        dedup_targets.select(row_key.alias("row"), is_canonical.alias("stays_once"))
    )
    flagged, keep_one_col = attach_lookup(
        docs, dedup_targets, xxhash64("doc_id", text_fingerprint())
    )
    deduplicated = flagged.filter(isnull(keep_one_col))
    if not dedup_targets.filter("stays_once").isEmpty():
        node_col = temp_column_name()
        exact_duplicates = flagged.filter(col(keep_one_col)).withColumn(
            node_col, text_fingerprint()
        )
        deduplicated = deduplicated.union(
            exact_duplicates.dropDuplicates([node_col]).drop(node_col)
        )
    return deduplicated.drop(keep_one_col)


def _assign_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def compute_buckets(column: pa.Array) -> Sequence[pa.Array]:
        keys = compute_band_keys(
            Shingles.of(column, likeness.shingle_words), likeness.bands, likeness.rows
        )
        return [
            pa.FixedSizeListArray.from_arrays(
                keys.ravel().view(np.int64), likeness.bands
            )
        ]

    nodes = docs.select("doc_id", text_fingerprint().alias("node"), "text")
    bucketed = materialize(
        map_texts(nodes, compute_buckets, "buckets array<long>").drop("text")
    )
    entries = bucketed.select(explode("buckets").alias("bucket"), "node")
    members = materialize(
        _filter_multi_value_groups(entries, "bucket", "node").distinct()
    )

    candidates = lookup(
        nodes.drop("doc_id"), members.select("node").distinct(), ["node"], "semi"
    )
    graph = _SimilarityGraph(materialize(candidates.dropDuplicates(["node"])), likeness)
    graph.settle(
        members.withColumns({"component": col("node"), "tail": _unbounded_tail()})
    )
    return graph.with_components(bucketed.drop("buckets"))


class _SimilarityGraph:
    """Tracks the connected components of ``texts`` (``node``, ``text``) as edges are found."""

    def __init__(self, texts: DataFrame, likeness: SimilarityConfig):
        self._texts = texts
        self._likeness = likeness
        self._components: Lookup | None = None

    def settle(self, members: DataFrame) -> None:
        """Merge the components of matching members of each bucket. See the module docstring."""
        members = self._link_to_pivots(members)
        if not members.isEmpty():
            members = self._link_to_pivots(self._by_rare_shingles(members))
        if not members.isEmpty():
            self._link_outsiders(members)

    def with_components(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with the current ``component`` of each ``node``."""
        joined = self._components.onto(rows.drop("component"))
        return joined.withColumn("component", coalesce("component", "node"))

    def _link_to_pivots(self, members: DataFrame) -> DataFrame:
        """Compare members with their bucket's highest-weight member and return unresolved ones."""
        pivots = members.groupBy("bucket").agg(
            F.max(struct("tail", "node", "component")).alias("other"),
            struct(
                *[F.max(col("tail")[name]).alias(name) for name in _UNBOUNDED_TAIL]
            ).alias("best"),
        )
        can_match = self._likeness.in_reach(col("tail"), col("best"))
        is_pivot = col("node") == col("other.node")
        candidates = (
            lookup(members, pivots, ["bucket"])
            .filter(can_match & ~is_pivot)
            .drop("best")
        )
        self._link(candidates)
        relabelled = self.with_components(candidates.drop("other"))
        return materialize(
            _filter_multi_value_groups(relabelled, "bucket", "component")
        )

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket by rare shingles, keying each bucket by the set of texts containing the shingle.

        Only these members' texts are retained, so later steps avoid shuffling the others.
        """
        width = self._likeness.shingle_words

        def extract_shingles(column: pa.Array) -> Sequence[pa.Array]:
            hashes, weights, offsets = Shingles.of(column, width)
            entries = pa.record_batch(
                {"shingle": hashes.view(np.int64), "weight": weights}
            )
            return [
                to_list_array(
                    entries.to_struct_array(),
                    offsets_to_group_ids(offsets),
                    len(column),
                )
            ]

        nodes = members.select("node", "component").distinct()
        texts = materialize(lookup(self._texts, nodes, ["node"], "inner"))
        self._texts = texts.drop("component")
        schema = "shingles array<struct<shingle: long, weight: double>>"
        shingled = map_texts(texts, extract_shingles, schema)
        shingles = materialize(shingled.select("node", "component", inline("shingles")))
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("texts"),
            bit_xor("node").alias("bucket"),
            _has_multiple_values("component").alias("mixed"),
        )
        shared_shingles = lookup(
            shingles, shingle_stats.filter("mixed").drop("mixed"), ["shingle"], "inner"
        )
        bucket_weights = shared_shingles.groupBy(
            "node", "component", "texts", "bucket"
        ).agg(
            F.sum("weight").alias("weight"),
            F.count("*").alias("shingles"),
            F.min("weight").alias("unit"),
        )

        frequency_window = Window.partitionBy("node").orderBy(desc("texts"), "bucket")
        weight, count = (
            F.sum(name).over(frequency_window) for name in ("weight", "shingles")
        )
        unit = F.min("unit").over(frequency_window)
        fields = zip([weight, count, unit, weight - count * unit], _UNBOUNDED_TAIL)
        tail = struct(*[value.alias(name) for value, name in fields])
        rebucketed = bucket_weights.select(
            "bucket", "node", "component", tail.alias("tail")
        )
        return materialize(
            rebucketed.filter(self._likeness.in_reach(col("tail"), _unbounded_tail()))
        )

    def _link_outsiders(self, members: DataFrame) -> None:
        """Compare members outside their bucket's largest component with the rest of the bucket.

        Large buckets are salted into tiles, and only those members are replicated to every tile.
        """
        sizes = members.groupBy("bucket", "component").count()
        largest = F.max(struct("count", "component"))["component"].alias("largest")
        n_tiles = ceil(F.sum("count") / _MEMBERS_PER_TILE).alias("tiles")
        members = lookup(
            members, sizes.groupBy("bucket").agg(largest, n_tiles), ["bucket"]
        )

        other = struct("tail", "node", "component").alias("other")
        salted = members.select("bucket", pmod("node", "tiles").alias("tile"), other)
        outside_largest = members.filter(col("component") != col("largest"))
        replicated = outside_largest.withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        )
        other_in_largest = col("other.component") == col("largest")
        is_canonical_pair = other_in_largest | (col("node") < col("other.node"))
        self._link(
            replicated.join(salted, ["bucket", "tile"]).filter(is_canonical_pair)
        )

    def _link(self, candidates: DataFrame) -> None:
        """Compare each candidate with its ``other`` and merge the components of those that match.

        Pairs that are already connected or cannot meet the threshold are skipped.
        """
        width = self._likeness.shingle_words

        def compute_similarity(
            texts: pa.Array, other_texts: pa.Array
        ) -> Sequence[np.ndarray]:
            encoded = (
                pa.concat_arrays([texts, other_texts]).fill_null("").dictionary_encode()
            )
            shingles = Shingles.of(encoded.dictionary, width)
            pairs = zip(*encoded.indices.to_numpy().reshape(2, -1))
            return [
                np.array(
                    [
                        probability_jaccard(*map(shingles.of_text, pair))
                        for pair in pairs
                    ]
                )
            ]

        can_match = self._likeness.in_reach(col("tail"), col("other.tail"))
        unconnected = candidates.filter(
            can_match & (col("component") != col("other.component"))
        )
        pairs = materialize(
            unconnected.select("node", col("other.node").alias("other")).distinct()
        )
        with_text = KeyedTable(self._texts, ["node"]).onto(pairs, "inner")
        other_texts = KeyedTable(self._texts.toDF("other", "other_text"), ["other"])
        text_pairs = other_texts.onto(with_text, "inner", size_by=pairs)
        scored = map_texts(
            text_pairs, compute_similarity, "similarity double", ["text", "other_text"]
        )

        is_match = col("similarity") >= self._likeness.threshold - _ROUNDING
        edges = scored.filter(is_match).select("node", "other")
        if self._components:
            edges = edges.union(self._components.table)
        self._components = Lookup(_components(materialize(edges)), ["node"])


def _unbounded_tail() -> Column:
    return struct(*[lit(value).alias(name) for name, value in _UNBOUNDED_TAIL.items()])


def _has_multiple_values(value: str) -> Column:
    """Return an aggregate that is true if the group has more than one distinct value."""
    return F.min(value) < F.max(value)


def _filter_multi_value_groups(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Keep the rows whose key has more than one distinct value."""
    groups = rows.groupBy(key).agg(_has_multiple_values(value).alias("mixed"))
    return lookup(rows, groups.filter("mixed").select(key), [key], "semi")


def _components(edges: DataFrame) -> DataFrame:
    """Return the connected component of each node in ``edges``.

    Each task first contracts its own edges without a shuffle. A pivot's edges are mostly
    co-located, so only the few components that span partitions need the distributed passes.
    """
    spark = edges.sparkSession
    ship_package(spark)
    edges_per_task = max(
        1, int(spark.conf.get(LOCAL_LINKS_SETTING, str(DEFAULT_LOCAL_LINKS)))
    )
    coalesced = edges.coalesce(edges.count() // edges_per_task + 1)
    local_roots = materialize(
        coalesced.mapInArrow(_contract_partition, "node long, root long")
    )
    roots = local_roots.groupBy("node").agg(
        F.min("root").alias("first"), F.count("*").alias("tasks")
    )
    boundary_nodes = roots.filter(col("tasks") > 1).drop("tasks")
    if boundary_nodes.isEmpty():
        return local_roots.toDF("node", "component")

    root_edges = (
        lookup(local_roots, boundary_nodes, ["node"], "inner")
        .select("root", "first")
        .distinct()
    )
    root_components = connected_components(root_edges.toDF("node", "other")).toDF(
        "first", "component"
    )
    resolved = lookup(roots, root_components, ["first"])
    return resolved.select("node", coalesce("component", "first").alias("component"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *[np.array(batch.columns) for batch in batches]]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while np.diff(roots[endpoints], axis=0).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
