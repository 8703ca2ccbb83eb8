import pytest
from pyspark.sql import functions as F

from coopwatch.operators.joins import Lookup
from coopwatch.runtime import BROADCAST_ROWS, ROWS_PER_TASK
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def skewed(spark):
    return spark.range(3_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 6, nullif(id % 401, 3)) AS k", "id"
    )


@pytest.fixture
def facts(spark):
    return spark.range(0, 500, 3).selectExpr("id AS k", "id * 10 AS fact")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_plain_join(
    as_if_huge, skewed, facts, how
):
    assert_same_rows(
        Lookup.of(facts, ["k"]).join(skewed, how), skewed.join(facts, ["k"], how)
    )


def test_hot_key_stays_distributed_across_partitions(as_if_huge, skewed, facts):
    joined_df = Lookup.of(facts, ["k"]).join(skewed).select("k", F.spark_partition_id())
    assert (
        len({partition_id for key, partition_id in rows_of(joined_df) if key == 6}) == 8
    )


def test_lookup_without_join_keys_matches_every_row(spark):
    df = spark.range(3)
    assert_same_rows(
        Lookup.of(df.agg(F.max("id").alias("top")), []).join(df),
        [(0, 2), (1, 2), (2, 2)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(configure, skewed, facts, how):
    configure({ROWS_PER_TASK: 60, BROADCAST_ROWS: 10})
    df = skewed.withColumn("k", F.col("k").cast("int"))
    assert_same_rows(
        Lookup.of(facts, ["k"]).join_sparse(df, how), df.join(facts, ["k"], how)
    )


def test_sparse_join_prefilters_most_unmatched_rows(
    spark, configure, facts, monkeypatch
):
    configure({BROADCAST_ROWS: 100})
    monkeypatch.setattr(Lookup, "join", lambda lookup, df, how: df)
    candidates_df = Lookup.of(facts, ["k"]).join_sparse(spark.range(20_000).toDF("k"))
    assert facts.count() <= candidates_df.count() < facts.count() + 200
