"""Fuzzy matching of strings at edit distance 1, without pairwise comparison.

Each string is expanded into itself and all its single-character deletion variants. Two strings
differ by a substitution if deleting the same position gives the same variant, and by an insertion
if a deletion variant of one equals the other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    overlay,
    sequence,
    substr,
    when,
)

from crewledger.functions.columns import digest
from crewledger.operators.components import connected_components
from crewledger.session import get_shuffle_partitions
from crewledger.sources.scratch import materialize

# The prefix and suffix around a block of this many characters are hashed once per block. Hashing
# them for each position would be very slow on long values, such as a pasted page of text.
_BLOCK_SIZE = 64

# Sentinel position for the variant with no character deleted.
_NO_DELETION = -1


def with_typo_clusters(df: DataFrame, column: str, name: str = "cluster") -> DataFrame:
    """Assign the same cluster id to strings connected by a chain of single-character edits.

    ``column`` must hold distinct, non-null strings. The ids are only meaningful within this result.
    """
    nodes = materialize(df.withColumn("node", monotonically_increasing_id()))
    edges = one_edit_links(nodes.select("node", col(column).alias("text")))
    clustered = nodes.join(connected_components(edges), "node", "left")
    return clustered.select(*df.columns, coalesce("component", "node").alias(name))


def one_edit_links(nodes: DataFrame) -> DataFrame:
    """Return edges (``node``, ``other``) between rows (``node``, ``text``) at edit distance 1.

    Strings that differ at the same position are linked only to the smallest node among them. This
    keeps the graph sparse while preserving connectivity and each node's smallest neighbour.
    """
    digest_cols = digest(["remainder"])
    variants = _deletion_variants(nodes).withColumns(digest_cols)
    # At most one string per position and character yields a given variant, so windows stay small.
    variant_window = Window.partitionBy(*digest_cols)
    position_window = Window.partitionBy(*digest_cols, "position")
    deletion = F.min(when(col("position") == _NO_DELETION, col("node"))).over(
        variant_window
    )
    substitution = F.min("node").over(position_window)
    neighbours = variants.select("node", array(substitution, deletion).alias("others"))
    return neighbours.select("node", explode("others").alias("other")).filter(
        "node != other"
    )


def _deletion_variants(nodes: DataFrame) -> DataFrame:
    """Return a compact ``remainder`` key for each node's text with each ``position`` deleted."""
    # The explodes below multiply the rows, so set the partition count instead of relying on size.
    repartitioned = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    block_starts = sequence(lit(0), length("text"), lit(_BLOCK_SIZE))
    start = col("start")
    blocks = repartitioned.withColumn("start", explode(block_starts)).select(
        "node",
        substr("text", start + 1, lit(_BLOCK_SIZE + 1)).alias("block"),
        md5(left("text", start)).alias("head"),
        md5(substr("text", start + _BLOCK_SIZE + 1)).alias("whole_tail"),
        md5(substr("text", start + _BLOCK_SIZE + 2)).alias("shifted_tail"),
    )
    last_index = least(length("block"), lit(_BLOCK_SIZE)) - 1
    variants = blocks.withColumn(
        "position", explode(sequence(lit(_NO_DELETION), last_index))
    )

    position = col("position")
    original_key = concat("head", "whole_tail", left("block", lit(_BLOCK_SIZE)))
    deletion_key = concat(
        "head", "shifted_tail", overlay("block", lit(""), position + 1, 1)
    )
    variant_key = when(position == _NO_DELETION, original_key).otherwise(deletion_key)
    return variants.select("node", "position", variant_key.alias("remainder"))
