"""Snapshots exposed as temporary views, unaffected by later changes to the source."""

from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.scratch import materialize


def create_snapshot(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as the temporary view ``name``, replacing any existing one."""
    materialize(df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_snapshot(spark: SparkSession, name: str) -> None:
    """Drop a snapshot's temporary view if it exists."""
    spark.catalog.dropTempView(name)
