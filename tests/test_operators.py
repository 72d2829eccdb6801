"""Test the distributed operators against brute-force results, with hot keys and many partitions."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id

from starmart.operators.components import connected_components
from starmart.operators.distinct import count_distinct_ids
from starmart.operators.lookup import (
    Lookup,
    fits_broadcast,
    join_lookups,
    join_sparse_lookup,
    prefilter_by_key_hash,
    prefilter_by_keys,
)
from starmart.operators.numbering import add_row_numbers
from starmart.operators.ranking import rank_by_amount
from starmart.operators.sketches import find_heavy_hitters
from starmart.session import temporary_settings
from starmart.sources.scratch import ScratchSpace
from tests.compare import assert_consecutive_ids, values
from tests.sales import make_df


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as folder:
        yield folder


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    return spark.range(0, 40_000, 1, 64).selectExpr(
        "if(id % 2 = 0, 7L, nullif(id, 1)) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, many_partitions, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id * 2 AS found")
    salted_df = join_lookups(df, Lookup(lookup_df, ["key"], how))
    assert values(salted_df) == values(df.join(lookup_df, "key", how))


def test_lookup_balances_identical_hot_key_rows(spark, no_broadcast, many_partitions):
    df = make_skewed_df(spark)
    lookup_df = spark.range(40_000).selectExpr("id AS key", "id AS found")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(df.join(lookup_df, "key")) > 0.5
        assert (
            largest_partition_share(
                join_lookups(df, Lookup(lookup_df, ["key"], "inner"))
            )
            < 0.15
        )


@pytest.mark.parametrize("hot", ["7L", "NULL"])
def test_lookup_balances_precounted_and_null_keys(
    spark, no_broadcast, many_partitions, hot
):
    df = spark.range(0, 40_000, 1, 64).selectExpr(f"if(id % 2 = 0, {hot}, id) AS key")
    key_counts_df = df.dropna().groupBy("key").agg(count("*").alias("uses"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_lookups(
            df, Lookup(key_counts_df, ["key"], counted=key_counts_df)
        )
        assert largest_partition_share(joined_df) < 0.15


@pytest.mark.parametrize(("partitions", "salted"), [(100, False), (1_000, True)])
def test_salting_depends_on_partition_count(
    spark, no_broadcast, capsys, partitions, salted
):
    df = spark.range(100_000).selectExpr("if(id % 1000 = 0, 7L, id) AS key")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        join_lookups(df, Lookup(spark.range(10).toDF("key"), ["key"])).explain()
    assert ("_salt" in capsys.readouterr().out) == salted


def test_salted_lookup_rejects_mismatched_key_types(spark, no_broadcast):
    lookup_df = spark.range(10).selectExpr("CAST(id AS int) AS key")
    with pytest.raises(TypeError, match="same types"):
        join_lookups(make_skewed_df(spark), Lookup(lookup_df, ["key"]))


@pytest.mark.parametrize("bitmap_words", [1, 1 << 22])
def test_sparse_lookup_matches_plain_join(
    spark, no_broadcast, monkeypatch, bitmap_words
):
    monkeypatch.setattr("starmart.operators.lookup._BITMAP_WORDS", bitmap_words)
    df = make_skewed_df(spark)
    lookup_df = spark.range(0, 50_000, 7).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS found"
    )
    assert values(join_sparse_lookup(df, lookup_df, ["key"])) == values(
        df.join(lookup_df, "key", "left")
    )


def test_only_tables_within_the_threshold_are_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(100_000_000))


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(5_000_000)
    keys_df = spark.range(0, 5_000_000, 5_000)
    filtered_rows = set(values(prefilter_by_keys(df, keys_df)))
    assert filtered_rows >= set(values(keys_df))
    assert len(filtered_rows) < 1_500


def test_hash_prefilter_keeps_each_match_once_across_key_types(spark):
    df = spark.range(2_000).selectExpr("id", "CAST(id % 1000 AS decimal(10,2)) AS key")
    keys_df = spark.range(100).selectExpr("CAST(nullif(id % 50, 0) AS int) AS key")
    assert values(prefilter_by_key_hash(df, keys_df)) == values(
        df.filter("key BETWEEN 1 AND 49")
    )


def test_row_numbers_are_consecutive_and_stable(spark, scratch, many_partitions):
    df = spark.range(0, 5_000, 1, 20).filter("id < 300 OR id > 2000")
    numbered_df = add_row_numbers(df, "number", scratch, after=2**40)
    assert_consecutive_ids((number for _, number in values(numbered_df)), 2**40)
    assert values(numbered_df.repartition(3)) == values(numbered_df)


def test_only_rows_matching_the_predicate_are_numbered(spark, scratch):
    predicate = nullif(col("id") % 3, lit(1)) == 0
    numbers = dict(
        values(
            add_row_numbers(
                spark.range(0, 900, 1, 7), "number", scratch, only=predicate
            )
        )
    )
    assert {key for key, number in numbers.items() if number} == set(range(0, 900, 3))
    assert_consecutive_ids(filter(None, numbers.values()))


def test_row_numbers_follow_sort_order_without_partition_skew(
    spark, scratch, many_partitions
):
    df = make_skewed_df(spark)
    numbered = values(
        add_row_numbers(df, "number", scratch, order_by=["key"]), "number", "key"
    )
    assert numbered == [
        (number, key) for number, (key,) in enumerate(values(df), start=1)
    ]
    partition_counts_df = (
        spark.read.parquet(f"{scratch.path}/*").groupBy("_part").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 10_000


def test_rank_counts_higher_amounts_across_buckets(
    spark, no_broadcast, many_partitions
):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), Decimal(rng.choice([0, rng.randint(-3_000, 3_000)])) / 100)
        for _ in range(600)
    ]
    ranked_df = rank_by_amount(
        make_df(spark, "team string, amount decimal(38,2)", rows),
        "team",
        "amount",
        "rank",
        5,
    )
    expected = [
        (
            team,
            amount,
            1
            + sum(
                other_team == team and other_amount > amount
                for other_team, other_amount in rows
            ),
        )
        for team, amount in rows
    ]
    assert values(ranked_df, "team", "amount", "rank") == sorted(expected)


def test_distinct_id_count_is_exact_at_block_boundaries(spark, many_partitions):
    ids = [None, -(2**63), 2**63 - 1, 2**32, *range(-130, 130)]
    rows = [
        *(("many", id_value) for id_value in ids * 2),
        ("last bit", 63),
        ("none", None),
    ]
    df = make_df(spark, "team string, id bigint", rows).repartition(5)
    counts_df = count_distinct_ids(df, ["team"], "id", "ids", {"rows": count("*")})
    assert values(counts_df) == [("last bit", 1, 1), ("many", 263, 528), ("none", 0, 1)]


def test_connected_components_on_chain_star_and_random_graphs(spark, scratch):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1_500, leaf) for leaf in range(1_000, 2_000))]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(200)
    ]
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        make_df(spark, "one int, other int", edges), scratch
    )
    assert values(result_df) == sorted(
        (n, min(nodes)) for n, nodes in components.items() if len(nodes) > 1
    )


def test_heavy_hitters_are_retained_when_merging_full_sketches(spark, many_partitions):
    df = spark.range(0, 300_000, 1, 30).selectExpr(
        "if(id < 3000, -1, if(id % 90 = 0, -2, if(id % 210 = 1, -3, id))) AS key"
    )
    exact = Counter(key for (key,) in values(df))
    estimated = dict(
        values(
            find_heavy_hitters(df, {"name": col("key")}, 0.0075), "key", "approx_rows"
        )
    )
    assert estimated == pytest.approx(
        {-1: exact[-1], -2: exact[-2]}, abs=300_000 * 0.0075 / 7
    )
