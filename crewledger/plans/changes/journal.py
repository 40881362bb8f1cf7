"""Exactly-once processing of a feed with at-least-once delivery.

Each new row is evaluated once and the decision is written to a journal (a write-ahead log). All
other tables are then updated from the journal, so tables that are written sequentially are still
consistent after a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from crewledger.operators.joins import KeyedTable
from crewledger.sources.scratch import materialize
from crewledger.sources.workspace import Workspace


def process_feed(
    workspace: Workspace,
    journal_name: str,
    feed: DataFrame,
    key: str,
    evaluate: Callable[[DataFrame], DataFrame],
    apply_decisions: Callable[[str, DataFrame], None],
) -> None:
    """Evaluate the feed's unprocessed rows, journal the decisions, then apply them.

    ``evaluate`` receives rows that may contain duplicates and returns one row per ``key``.
    ``apply_decisions`` receives a label and the decisions, and must be idempotent per label: it is
    first called for the previous run, which may have been interrupted. A subsequent run with no
    new rows writes nothing new.
    """
    journal = workspace.stored(journal_name)
    labels = journal.labels()
    if labels:
        apply_decisions(labels[-1], journal.find(labels[-1]))
        feed = materialize(get_unprocessed_rows(feed, journal.all_parts(), key))
        if feed.isEmpty():
            return
    label = f"{journal_name}-{len(labels) + 1}"
    apply_decisions(label, journal.write(label, evaluate(feed)))


def get_unprocessed_rows(feed: DataFrame, journal: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``feed`` whose ``key`` is null or not in ``journal``.

    For numeric keys, the feed's key range is pushed down to the journal scan to skip parts outside
    it. Hash keys are spread across all parts, so a range filter on them would skip nothing.
    """
    processed_keys = journal.select(key)
    if isinstance(feed.schema[key].dataType, NumericType):
        processed_keys = processed_keys.filter(
            col(key).between(*feed.agg(F.min(key), F.max(key)).first())
        )
    return KeyedTable(processed_keys, [key]).onto(feed, "anti")
