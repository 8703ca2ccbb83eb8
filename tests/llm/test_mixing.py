import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coopwatch.llm import mixing
from coopwatch.llm.frames import uniform
from coopwatch.llm.mixing import (
    cyclic_weights,
    assign_draws_to_shards,
    sample_hypergeometric,
    mix_sources,
)
from tests.llm.corpus import (
    WORD_PATTERN,
    to_multiset,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)


def table(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(3)


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["B"] * 700 + ["a"] * 20 + ["é"] * 180 + [None] * 100
    docs = table(
        spark,
        [
            (doc_id, random_text(rng, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mixture = mix_sources(docs, cyclic_weights(docs))
    # 10,000 words are split 1:2:3:1. "a" is capped at 600, then "é" at 5,400, and the others split the rest evenly.
    targets = {"B": 2000, "a": 600, "é": 5400, None: 2000}
    assert dict(mixture.targets.select("source", "target").collect()) == pytest.approx(
        targets
    )

    mixed_rows = mixture.rows.collect()
    assert {
        source: 10 * count
        for source, count in Counter(row.source for row in mixed_rows).items()
    } == targets
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert max(row.epoch for row in mixed_rows) == 2
    for shard in range(8):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert 85 < len(shard_rows) < 165
        assert (
            0.38 < sum(row.source == "é" for row in shard_rows) / len(shard_rows) < 0.7
        )
        assert (
            sum(
                prev.source != curr.source
                for prev, curr in zip(shard_rows, shard_rows[1:])
            )
            > len(shard_rows) / 3
        )
    assert (
        mix_sources(docs.repartition(5), cyclic_weights(docs)).rows.collect()
        == mixed_rows
    )


def test_handles_edge_case_rows_and_weights(spark, as_if_huge):
    rng = random.Random(1)
    rows = [(doc_id, text, "") for doc_id, text in make_edge_case_documents()] + [
        (1, None, "blank"),
        (2, "a b", "unweighted"),
    ]
    rows += [(10 + i, random_text(rng, rng.randint(1, 40)), None) for i in range(200)]
    weight_rows = [("", 1.0), (None, 2.0), ("blank", 5.0), ("absent", 9.0)]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    mixture = mix_sources(
        with_clashing_columns(table(spark, rows), "key", "lot", "size"),
        weights,
        share=0.8,
    )
    mixed_rows = mixture.rows.collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(WORD_PATTERN.findall(row.text))
    budget = 0.8 * sum(len(WORD_PATTERN.findall(text or "")) for _, text, _ in rows)
    assert set(word_counts) == {"", None}
    assert (
        abs(word_counts[""] - budget / 3) <= 200
        and abs(word_counts[None] - budget * 2 / 3) <= 1
    )
    assert all(
        row["key"] == "mine" and WORD_PATTERN.search(row.text) for row in mixed_rows
    )


def test_heavily_duplicated_row_is_downsampled_and_spread_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_REPEATED_BYTES_PER_TASK", 10_000)
    rng = random.Random(2)
    rows = [(None, random_text(rng, 10), "copies")] * 600 + [
        (doc_id, random_text(rng, 10), "others") for doc_id in range(600)
    ]
    docs = table(spark, rows).withColumn("tags", F.create_map(F.lit("kept"), F.lit(1)))
    mixture = mix_sources(docs, cyclic_weights(docs))
    mixed_rows = mixture.rows.collect()
    assert to_multiset(mixture.sizes, "source") == {("copies",): 600, ("others",): 600}
    assert Counter(row.source for row in mixed_rows) == {"copies": 400, "others": 800}
    assert (
        max(Counter(row.shard for row in mixed_rows if row.source == "copies").values())
        < 80
    )
    assert all(row.tags == {"kept": 1} for row in mixed_rows)
    assert (
        mix_sources(docs.repartition(5, "text"), cyclic_weights(docs)).rows.collect()
        == mixed_rows
    )


@pytest.mark.parametrize("target", [14_400, 101_500])
def test_target_is_met_when_cutoff_falls_on_very_long_document(spark, target):
    # The lower target needs thousands of short documents after the long one; the higher needs the long one itself.
    long_text = "word " * 100_000
    positions_df = spark.range(100).select(
        "id", uniform(F.lit(0), "id", F.lit(long_text)).alias("place")
    )
    long_doc_id = positions_df.filter("place BETWEEN 0.2 AND 0.4").first().id
    docs = table(
        spark,
        [
            (long_doc_id, long_text, "x"),
            *((100 + i, "one two three", "x") for i in range(5_000)),
        ],
    )
    mixed_rows = mix_sources(
        docs, cyclic_weights(docs), share=target / 115_000
    ).rows.collect()
    assert sum(len(WORD_PATTERN.findall(row.text)) for row in mixed_rows) == target
    assert len({row.doc_id for row in mixed_rows}) == len(mixed_rows)


def test_empty_table(spark):
    docs = table(spark, [])
    assert mix_sources(docs, cyclic_weights(docs)).rows.collect() == []


def test_draws_are_assigned_exactly_once_and_balanced_across_shards(spark):
    quotas = {"hot": 5_000, "some": 333, "one": 1, "none": 0}
    quotas_df = spark.createDataFrame(quotas.items(), "key string, quota long")
    assignments = to_multiset(
        assign_draws_to_shards(quotas_df, n_shards=77, seed=0), "key", "draw", "shard"
    )
    expected_draws = [(key, draw) for key in quotas for draw in range(quotas[key])]
    assert sorted(row[:2] for row in assignments.elements()) == sorted(expected_draws)
    assert set(Counter(shard for _, _, shard in assignments).values()) == {69, 70}


@pytest.mark.parametrize(
    "pool, marked, drawn", [(20, 7, 9), (10, 10, 4), (2_000, 1_900, 1_000)]
)
def test_samples_follow_hypergeometric_distribution(spark, pool, marked, drawn):
    sample_col = sample_hypergeometric(
        *(F.lit(param).cast("long") for param in (pool, marked, drawn)), F.col("id")
    )
    counts = dict(spark.range(5_000).groupBy(sample_col).count().collect())
    for successes in range(min(marked, drawn) + 1):
        probability = (
            math.comb(marked, successes)
            * math.comb(pool - marked, drawn - successes)
            / math.comb(pool, drawn)
        )
        assert counts.get(successes, 0) / 5_000 == pytest.approx(probability, abs=0.02)
