"""Compare the skew-resistant operators with the equivalent plain joins, windows and loops."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    floor,
    greatest,
    isnotnull,
    last,
    lit,
    rank,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from crewledger.operators import ranking
from crewledger.operators.constraints import Constraints, check, list_violations
from crewledger.operators.duplicates import deduplicate, number_copies
from crewledger.operators.joins import BROADCAST_BYTES_SETTING, KeyedTable, lookup
from crewledger.operators.sampling import sample_per_stratum
from crewledger.operators.skew import hot_key_filter
from crewledger.operators.windows import LastValue, RunningTotal, look_back
from crewledger.sources.tables import LAYOFFS
from tests.support import LARGE_TABLE_SETTINGS, make_df, collect_sorted_rows, settings


def make_skewed_df(spark, count=300):
    """Build a DataFrame with a unique ``id``, a ``key`` skewed to 0 and null, and extreme values."""
    rng = random.Random(5)
    values = [None, 0, -1, 7, 16_383, 16_384, -(2**40), 2**40]
    keys = [0] * 40 + [None] * 30 + list(range(1, 30))
    rows = [
        (n, rng.choice(keys), rng.choice(values))
        for n in rng.sample(range(10**6), count)
    ]
    return make_df(spark, rows, id="bigint", key="int", value="bigint").repartition(3)


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_require_high_row_count_and_fraction(spark):
    key = when(col("id") % 3 != 0, col("id") % 1000).alias("key")
    assert hot_key_filter(spark.range(3_000).select(key), ["key"]) is None
    df = spark.range(300_000).select(key)
    assert collect_sorted_rows(df.filter(hot_key_filter(df, ["key"])).distinct()) == [
        (None,)
    ]


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("left", True), ("left", False), ("inner", True), ("anti", False)],
)
def test_lookup_matches_plain_join(any_size, how, nulls_match):
    df = make_skewed_df(any_size)
    lookup_df = make_df(
        any_size, [(0, "hot"), (None, "null"), (3, "cold")], key="int", name="string"
    )
    condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    expected = df.join(lookup_df, condition, how).drop(lookup_df.key)
    assert collect_sorted_rows(
        lookup(df, lookup_df, ["key"], how, nulls_match=nulls_match)
    ) == collect_sorted_rows(expected)


def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(spark, capsys):
    for width, is_broadcast in [(10, True), (9_000, False)]:
        lookup_df = spark.range(10_000).withColumn(
            "note", struct(repeat(lit("x"), width))
        )
        lookup(spark.range(10**9), lookup_df, ["id"]).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_chained_running_measures_match_plain_window(any_size):
    df = make_skewed_df(any_size)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_total = when(col("id") % 40 == 0, col("total"))
    expected = df.withColumn(
        "total", zeroifnull(F.sum("value").over(preceding_window))
    ).withColumn("mark", last(sparse_total, ignorenulls=True).over(preceding_window))
    actual = look_back(
        df,
        ["key"],
        ["id"],
        {"total": RunningTotal("value")},
        {"mark": LastValue(sparse_total)},
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_table_matches_plain_windows(spark, keys):
    df = make_skewed_df(spark)
    value_window = Window.partitionBy(*keys).orderBy(desc("value"))
    running_total = when(isnotnull("value"), F.sum("value").over(value_window))
    ranks = [rank().over(value_window), dense_rank().over(value_window)]
    tie_count = F.count("*").over(Window.partitionBy(*keys, "value"))
    ranked_df = df.select(*keys, "value", *ranks, running_total, tie_count)
    assert collect_sorted_rows(
        ranking.rank_table(df, keys, "value")
    ) == collect_sorted_rows(ranked_df.distinct())


def test_consecutive_ids_follow_sort_order_without_gaps(any_size):
    numbered_df = ranking.with_consecutive_ids(make_skewed_df(any_size), "id", "number")
    assert [
        number for _, number in collect_sorted_rows(numbered_df["id", "number"])
    ] == list(range(1, 301))


def test_row_numbers_match_plain_window_with_duplicate_rows(any_size, monkeypatch):
    monkeypatch.setattr(ranking, "_COPIES_PER_CHUNK", 4)
    df = make_skewed_df(any_size).drop("id")
    expected = df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_sorted_rows(
        ranking.with_row_number(df, ["key"], "n")
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ranking.with_row_number(df.drop("id"), ["key"], "n"),
        lambda df: look_back(df, ["key"], ["id"], {"n": RunningTotal("id")}),
        lambda df: lookup(df, df.groupBy("key").agg(F.count("*").alias("n")), ["key"]),
        lambda df: KeyedTable(df.toDF("key", "n"), ["key"]).onto(df),
        lambda df: ranking.with_consecutive_ids(df, "id", "n"),
    ],
    ids=["row_number", "look_back", "lookup", "keyed_table", "consecutive_ids"],
)
def test_hot_key_is_spread_across_partitions(spark, monkeypatch, operator):
    monkeypatch.setattr(ranking, "_COPIES_PER_CHUNK", 200)
    df = spark.range(20_000, numPartitions=8).withColumn(
        "key", col("id") * (col("id") % 2)
    )
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    ):
        assert get_max_partition_fraction(operator(df).filter("n >= 0")) < 0.3


def test_union_of_deduplicated_and_duplicate_rows_equals_input(spark, awkward_tables):
    raw_df = LAYOFFS.read(spark, awkward_tables)
    keys = ["company", "total_laid_off"]
    deduplicated_df = deduplicate(raw_df, keys).drop("copies")
    duplicates_df = number_copies(raw_df, keys).filter("row_num > 1").drop("row_num")
    assert collect_sorted_rows(
        deduplicated_df.union(duplicates_df)
    ) == collect_sorted_rows(raw_df)
    assert collect_sorted_rows(
        deduplicate(deduplicated_df, keys).drop("copies")
    ) == collect_sorted_rows(deduplicated_df)


def test_lists_all_constraint_violations_per_row(spark):
    rows = [
        (1, 10, "é🚀", "2020-01-01"),
        (2, None, "abc", ""),
        (3, 7, None, None),
        (4, 7, "", None),
    ]
    df = make_df(spark, rows, line="int", id="int", code="string", day="string")
    constraints = Constraints(
        required=["id"], unique="id", max_lengths={"code": 2}, iso_dates=["day"]
    )
    assert collect_sorted_rows(list_violations(check(df, constraints), "line")) == [
        (2, "code", "too_long"),
        (2, "day", "bad_date"),
        (2, "id", "required"),
        (3, "id", "duplicate_key"),
        (4, "id", "duplicate_key"),
    ]


def test_sample_depends_on_seed_but_not_on_partitioning_or_order(spark):
    skewed_df = make_skewed_df(spark).drop("id")

    def collect_sample(df, seed):
        return collect_sorted_rows(sample_per_stratum(df, col("key"), 5, seed))

    sampled_rows = collect_sample(skewed_df, seed=1)
    assert (
        sampled_rows
        == collect_sample(skewed_df.orderBy("value").coalesce(1), seed=1)
        != collect_sample(skewed_df, seed=2)
    )
    assert not Counter(sampled_rows) - Counter(collect_sorted_rows(skewed_df))
    stratum_sizes = Counter(key for key, _ in collect_sorted_rows(skewed_df))
    assert Counter(key for key, _ in sampled_rows) == {
        key: min(n, 5) for key, n in stratum_sizes.items()
    }


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    # 3,000 strata of ten rows, six of them identical; two rows are sampled per stratum.
    df = (
        spark.range(30_000)
        .select(
            floor(col("id") / 10).alias("stratum"), greatest(col("id") % 10 - 5, lit(0))
        )
        .toDF("stratum", "row")
    )
    sampled_rows = collect_sorted_rows(
        sample_per_stratum(df, col("stratum"), 2, seed=0)
    )
    sample_counts = Counter(row for _, row in sampled_rows)
    assert sample_counts == pytest.approx(
        {0: 3600, 1: 600, 2: 600, 3: 600, 4: 600}, abs=100
    )
    duplicate_pair_count = sum(count == 2 for count in Counter(sampled_rows).values())
    assert duplicate_pair_count == pytest.approx(3000 * (6 / 10) * (5 / 9), abs=100)


def test_large_sample_is_uniformly_distributed(spark):
    df = spark.range(200_000).withColumn("stratum", col("id") < 3_000)
    sampled_rows = collect_sorted_rows(
        sample_per_stratum(df, col("stratum"), 5_000, seed=0)
    )
    assert len(set(sampled_rows)) == len(sampled_rows) == 3_000 + 5_000
    assert sum(row_id > 101_500 for row_id, _ in sampled_rows) == pytest.approx(
        2_500, abs=150
    )


def test_mismatched_join_key_types_raise_at_any_size(any_size):
    with pytest.raises(TypeError, match="bigint and int"):
        lookup(make_skewed_df(any_size), any_size.range(5).toDF("key"), ["key"])


def test_wide_lookup_rows_for_hot_keys_are_salted_instead_of_broadcast(spark, capsys):
    df = spark.range(20_000, numPartitions=8).select((col("id") * 0).alias("key"))
    lookup_df = make_df(spark, [(0, "x" * 500)], key="bigint", note="string")
    for threshold, is_broadcast in [("1000", True), ("100", False)]:
        with settings(
            spark, {**LARGE_TABLE_SETTINGS, BROADCAST_BYTES_SETTING: threshold}
        ):
            joined_df = KeyedTable(lookup_df, ["key"]).onto(df, "inner")
            joined_df.explain()
            assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
            assert (
                joined_df.count() == 20_000
                and get_max_partition_fraction(joined_df) < 1
            )
