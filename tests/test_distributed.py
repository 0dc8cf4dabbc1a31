import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when, xxhash64

from airside.distributed import broadcast, skew
from airside.distributed.components import connected_components
from airside.distributed.ordered import apply_over_ordered_groups
from airside.distributed.sampling import stratified_sample
from airside.sources.scratch import materialize
from tests.helpers import physical_plan, collect_sorted_rows


def make_skewed_dataframe(spark, size: int):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(size).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_large_groups_are_hot(spark):
    df = make_skewed_dataframe(spark, 900_000)
    assert collect_sorted_rows(
        df.filter(skew.find_hot_groups(df, ["key"])).select("key").distinct()
    ) == [(-1,)]
    assert skew.find_hot_groups(df, ["id"]) is None


def test_group_hot_on_multiple_days_counts_once_toward_limit(
    spark, small_limits, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", 2)
    rows = [(1, day) for day in range(5) for _ in range(20)] + [(2, 0)] * 10 + [(3, 0)]
    rows = spark.createDataFrame(rows, "key long, day long")
    is_hot = skew.find_hot_groups(rows, ["key"], per=["day"])
    assert collect_sorted_rows(rows.filter(is_hot).select("key").distinct()) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("keep_repeats", [True, False])
def test_skewed_many_to_many_join_matches_brute_force(
    spark, small_limits, keep_repeats
):
    rng = random.Random(1)
    keys = [0, 0, 0, None, *range(9)]
    rows = [(rng.choice(keys), rng.choice([1, 2, 3, None])) for _ in range(99)]
    rows += [(0, 1)] * 23 + [(0, 3)] * 17
    left = spark.createDataFrame(rows, "key int, a int")
    is_hot = skew.find_hot_groups(left, ["key"], quadratic=True)
    joined = skew.join_many_to_many(
        left, left.toDF("key", "b"), ["key"], col("a") < col("b"), is_hot, keep_repeats
    )
    expected = [
        (left_key, a, b)
        for (left_key, a), (right_key, b) in itertools.product(rows, rows)
        if None not in (left_key, a, b) and left_key == right_key and a < b
    ]
    collection_type = Counter if keep_repeats else set
    assert collection_type(collect_sorted_rows(joined)) == collection_type(expected)


@pytest.mark.parametrize("values", [2, 3_000], ids=["copies", "different rows"])
def test_hot_group_join_output_is_spread_across_partitions(spark, values):
    left = spark.range(3_000).select(
        lit(1).alias("key"), (col("id") % values).alias("a")
    )
    is_hot = skew.find_hot_groups(left, ["key"], quadratic=True)
    joined = skew.join_many_to_many(
        left, left.toDF("key", "b"), ["key"], col("a") < col("b"), is_hot
    )
    assert largest_task_share(joined) < 0.3


def test_join_avoids_pairwise_comparison_of_unmatched_duplicates(spark):
    left = spark.range(3_000_000).select(
        lit(1).alias("key"), (col("id") % 2).alias("a")
    )
    is_hot = skew.find_hot_groups(left, ["key"], quadratic=True)
    unsatisfiable_condition = col("a") + 5 < col("b")
    joined = skew.join_many_to_many(
        left, left.toDF("key", "b"), ["key"], unsatisfiable_condition, is_hot
    )
    assert joined.count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_many_to_one_join_matches_native_join(spark, small_limits, how):
    df = make_skewed_dataframe(spark, 60).union(
        spark.range(9).withColumn("key", lit(999))
    )
    lookup = spark.range(-1, 30).select(
        col("id").alias("key"), (col("id") * 2).alias("fact")
    )
    joined = skew.join_many_to_one(df, lookup, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup, "key", how)
    )


@pytest.mark.parametrize(
    "limits", [None, "small_limits"], ids=["broadcast", "shuffled"]
)
def test_split_by_keys_separates_matched_and_unmatched_rows(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    keys_df = spark.range(-1, 9).toDF("key")
    matched_df, unmatched_df = skew.split_by_keys(
        make_skewed_dataframe(spark, 60), keys_df
    )
    assert collect_sorted_rows(matched_df, "id") == [
        (n,) for n in range(60) if n % 3 == 0 or n < 9
    ]
    assert collect_sorted_rows(unmatched_df, "id") == [
        (n,) for n in range(9, 60) if n % 3
    ]


def test_join_does_not_match_on_hash_collision(spark):
    # xxhash64 skips nulls, so these two keys collide.
    left = spark.createDataFrame([(1, None, 0), (None, 1, 0)], "x int, y int, a int")
    assert left.select(xxhash64("x", "y")).distinct().count() == 1
    assert skew.join_many_to_many(
        left, left.toDF("x", "y", "b"), ["x", "y"], lit(True), None
    ).isEmpty()


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew.join_many_to_one(
            spark.range(1), spark.sql("SELECT 1 AS id"), ["id"], "inner"
        )


def test_window_functions_span_hot_group_slices(spark, small_limits):
    df = make_skewed_dataframe(spark, 300)

    def apply_windows(df, groups):
        df = groups.with_running_sums(groups.with_previous(df, "id"), so_far=col("id"))
        df = groups.with_totals(df, size=lit(1))
        return df.select("id", col("previous.id").alias("before"), "so_far", "size")

    hot_ids = list(range(0, 300, 3))
    expected = list(
        zip(
            hot_ids,
            [None, *hot_ids],
            itertools.accumulate(hot_ids),
            itertools.repeat(100),
        )
    )
    expected += [(n, None, n, 1) for n in range(300) if n % 3]
    actual = apply_over_ordered_groups(df.union(df), ["key"], ["id"], apply_windows)
    assert collect_sorted_rows(actual) == sorted(expected)


def test_broadcast_is_skipped_above_size_limit(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    right = materialize(session.range(100), "test")

    def get_join_plan():
        return physical_plan(
            session.range(9).join(broadcast.broadcast_if_small(right), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize(
    "batch_size", [7, 10_000], ids=["edges apart", "edges together"]
)
def test_connected_components_of_chain_star_and_cycle(spark, batch_size):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    star = [("hub", f"s{n}") for n in range(50)]
    cycles = [("x", "y"), ("y", "x"), ("z", "z")]
    edges = spark.createDataFrame([*chain, *star, *cycles], "a string, b string")
    nodes_by_component: dict[str, set] = {}
    for node, component in collect_sorted_rows(
        connected_components(edges), "node", "component"
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    expected = [
        {node for edge in subgraph for node in edge}
        for subgraph in (chain, star, [("x", "y")])
    ]
    assert sorted(nodes_by_component.values(), key=len) == sorted(expected, key=len)


def test_sample_is_exact_and_independent_of_row_order(spark):
    sizes = {None: 1, 1: 10, 2: 11, 3: 2_345}
    rows = [(stratum, n % 700) for stratum, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(rows, "stratum int, value int")
    sample = collect_sorted_rows(stratified_sample(df, ["stratum"], 10))
    assert Counter(stratum for stratum, _ in sample) == {None: 1, 1: 1, 2: 2, 3: 235}
    assert not Counter(sample) - Counter(rows)
    shuffled = df.orderBy(rand(1)).repartition(5)
    assert collect_sorted_rows(stratified_sample(shuffled, ["stratum"], 10)) == sample
    assert collect_sorted_rows(stratified_sample(df, ["stratum"], 10, seed=1)) != sample


def test_duplicate_rows_are_sampled_individually(spark, small_limits):
    df = make_skewed_dataframe(spark, 9_000).select("key", lit(0).alias("stratum"))
    sample = stratified_sample(df, ["stratum"], 10)
    assert 240 < sample.filter("key = -1").count() < 360


@pytest.mark.parametrize("one_in", [1, 7])
def test_large_stratum_sample_is_exact_and_uniform(spark, one_in):
    df = spark.range(70_001).withColumn("stratum", lit(0))
    ids = [
        value
        for (value,) in collect_sorted_rows(
            stratified_sample(df, ["stratum"], one_in), "id"
        )
    ]
    assert len(ids) == len(set(ids)) == 70_000 // one_in + 1
    assert sum(ids) / len(ids) == pytest.approx(35_000, rel=0.03)
