"""Write streams to stored tables with exactly-once semantics.

Each run processes the available files and then stops; the next run with the same output directory
resumes from the checkpoint. Arbitrarily late rows must still be processed, so no stream uses a
watermark.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from crewledger.functions.columns import digest
from crewledger.operators.joins import lookup
from crewledger.session import default_settings
from crewledger.sources import files
from crewledger.sources.scratch import materialize, short_lived_scratch
from crewledger.sources.stored import StoredTable
from crewledger.sources.workspace import Workspace

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]

# Aggregation state retains every key, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _deduplicate_batch(
    digest_table: StoredTable, label: str, batch_df: DataFrame
) -> DataFrame:
    """Deduplicate rows within a batch and against earlier batches recorded in ``digest_table``.

    Duplicates are combined map-side before the shuffle. Nothing depends on time, so a retried batch
    yields the same rows. The stored digests are scanned without a shuffle unless the batch is too
    large to broadcast.
    """
    digest_columns = digest(batch_df.columns)
    df = batch_df.distinct().withColumns(digest_columns)
    previous_digests = digest_table.all_parts(before=label)
    if previous_digests is not None:
        df = materialize(df)
        duplicates = lookup(
            previous_digests, df.select(*digest_columns), list(digest_columns), "semi"
        )
        df = lookup(df, duplicates, list(digest_columns), "anti")
    digest_table.write_once(label, lambda: df.select(*digest_columns))
    return df.drop(*digest_columns)


def append_deduplicated(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate and transform a stream, append it to the table ``name``, and return the table."""
    table = workspace.stored(name)
    digest_table = workspace.stored(f"{name}_seen")
    _run_stream(
        workspace,
        name,
        stream_df,
        table,
        lambda *args: transform(_deduplicate_batch(digest_table, *args)),
    )
    return table.all_parts()


def merge_deduplicated(
    workspace: Workspace, name: str, stream_df: DataFrame, merge: Merge
) -> DataFrame:
    """Merge each deduplicated batch into a small table, writing a new version per batch."""
    table = workspace.stored(name)
    digest_table = workspace.stored(f"{name}_seen")

    def merge_batch(label: str, batch_df: DataFrame) -> DataFrame:
        return merge(table.latest(), _deduplicate_batch(digest_table, label, batch_df))

    _run_stream(workspace, name, stream_df, table, merge_batch)
    return table.latest()


def write_aggregate_snapshots(
    workspace: Workspace,
    name: str,
    aggregated_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to a small streaming aggregate and write a new version per batch."""
    table = workspace.stored(name)
    _run_stream(
        workspace,
        name,
        aggregated_df,
        table,
        lambda _, batch_df: transform(batch_df),
        "complete",
    )
    return table.latest()


def merge_change_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    merge: Merge,
    rewrite_at: float,
    preaggregate: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Maintain and return a large table, using merge-on-read to limit write amplification.

    Each batch is passed through ``preaggregate`` and appended to ``<name>_changes``. The result is
    the latest full version merged with the pending changes. A run ends by compacting them into a
    new full version if the changes have at least ``rewrite_at`` times as many rows as that version.
    """
    table = workspace.stored(name)
    change_log = workspace.stored(f"{name}_changes")
    _run_stream(
        workspace,
        name,
        stream_df,
        change_log,
        lambda _, batch_df: preaggregate(batch_df),
    )

    version = table.version()
    base_df = table.latest()
    labels = change_log.labels()
    paths = change_log.paths()[labels.index(version.label) + 1 if version else 0 :]
    if not paths:
        return base_df
    pending_df = workspace.spark.read.parquet(*paths)
    if base_df is None or pending_df.count() >= rewrite_at * base_df.count():
        return table.write(labels[-1], merge(base_df, pending_df))
    return merge(base_df, pending_df)


def _run_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[str, DataFrame], DataFrame],
    output_mode: str = "update",
) -> None:
    """Run the stream, writing ``process_batch(label, batch_df)`` to ``table`` for each batch.

    ``process_batch`` must evaluate an aggregated batch exactly once.
    """
    checkpoint = files.join(workspace.output_dir, "checkpoints", name)
    # Without the checkpoint, batch IDs would restart at 0 and collide with committed batches.
    if not files.exists(workspace.spark, checkpoint) and table.labels():
        raise FileNotFoundError(
            f"{table.path} cannot be continued without {checkpoint}"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.find(label) is None:
            with short_lived_scratch():
                table.write(label, process_batch(label, batch_df))
        else:
            # Already written before a restart, but it must be evaluated to commit the stream state.
            batch_df.write.format("noop").mode("append").save()

    with default_settings(workspace.spark, _ROCKSDB_STATE_SETTINGS):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table.version() is None:
        label = "before-first-file"
        table.write(
            label,
            process_batch(label, workspace.spark.createDataFrame([], stream_df.schema)),
        )
