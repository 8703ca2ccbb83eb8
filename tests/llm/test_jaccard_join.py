import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coopwatch.llm import jaccard_join
from coopwatch.llm.arrays import Ragged, lengths_to_bounds
from coopwatch.llm.components import connected_components
from coopwatch.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from coopwatch.llm.partenum import PartEnum
from tests.llm.corpus import (
    WORD_PATTERN,
    to_multiset,
    component_ids,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)


def brute_force_jaccard_clusters(
    rows, shingle_words: int, threshold_pct: int, count_links: bool = False
) -> Counter:
    shingles = []
    for _, text in rows:
        words = tuple(WORD_PATTERN.findall((text or "").encode().lower().decode()))
        n_windows = max(len(words) - shingle_words + 1, 1) if words else 0
        shingles.append(
            {words[start : start + shingle_words] for start in range(n_windows)}
        )
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if shingles[i]
        and 100 * len(shingles[i] & shingles[j])
        >= threshold_pct * len(shingles[i] | shingles[j])
    ]
    ids = [doc_id for doc_id, _ in rows]
    link_counts = (
        [np.bincount(np.ravel(edges), minlength=len(rows)).tolist()]
        if count_links
        else []
    )
    return Counter(
        zip(ids, map(len, shingles), component_ids(ids, edges), *link_counts)
    )


def make_near_duplicate_corpus():
    """Build near-duplicate clusters with and without their original, a long chain, templated pages and short texts."""
    rng = random.Random(5)
    texts = []
    for length in (12, 30, 70, 150, 400):
        original = random_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 30))
            for _ in range(25)
        ]
    excluded_original = random_text(rng, 220)
    texts += [apply_random_edits(rng, excluded_original, 3) for _ in range(40)]
    words = random_text(rng, 400).split(" ")
    texts += [" ".join(words[start : start + 103]) for start in range(0, 290, 8)]
    template = random_text(rng, 100)
    texts += [f"{template} {random_text(rng, rng.randrange(5, 30))}" for _ in range(40)]
    texts += [" ".join(words[:length]).upper() for length in range(1, 30)]
    long_text = random_text(rng, 40_000)
    texts += [long_text, apply_random_edits(rng, long_text, 300)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    result = cluster_by_jaccard(
        with_clashing_columns(
            make_documents_df(spark, rows), "component", "component_id"
        ),
        4,
        0.85,
    )
    assert to_multiset(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_clusters(rows, 4, 85)
    assert to_multiset(result, "component", "digest") == {("mine", "mine"): len(rows)}


def test_clusters_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, as_if_huge
):
    rows = [row for row in make_near_duplicate_corpus() if len(row[1] or "") < 10_000]
    result = cluster_by_jaccard(make_documents_df(spark, rows), tile_shingles=1_500)
    assert to_multiset(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_clusters(rows, 5, 80)


def test_every_link_is_counted_once_across_tiles(spark):
    rows = [row for row in make_near_duplicate_corpus() if len(row[1] or "") < 10_000]
    docs = with_clashing_columns(make_documents_df(spark, rows), "copies", "n_links")
    result = cluster_by_jaccard(docs, tile_shingles=1_500, count_links=True)
    assert to_multiset(
        result, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard_clusters(rows, 5, 80, count_links=True)


def test_texts_are_joined_to_tiles_with_sort_merge_join(spark, monkeypatch, capsys):
    original_per_tile = jaccard_join._per_tile
    join_strategies = []

    def record_join_strategy(members, *args):
        members.explain()
        join_strategies.append(re.search(r"\w+Join", capsys.readouterr().out)[0])
        return original_per_tile(members, *args)

    monkeypatch.setattr(jaccard_join, "_per_tile", record_join_strategy)
    rng = random.Random(7)
    text = random_text(rng, 200)
    cluster_by_jaccard(
        make_documents_df(
            spark, [(doc_id, apply_random_edits(rng, text, 1)) for doc_id in range(5)]
        ),
        count_links=True,
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(6)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    null_id_text = random_text(rng, 20)
    rows = [
        (5, text),
        (3, apply_random_edits(rng, text, 1)),
        (None, text),
        *[(7, other_text)] * 2,
        *[(None, null_id_text)] * 2,
    ]
    rows += [(8, ""), (9, ""), (10, None)]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert deduped_df.columns == ["doc_id", "text"]
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        [rows[1], rows[3], rows[5], *rows[7:]]
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_table(spark, count_links):
    assert (
        cluster_by_jaccard(
            make_documents_df(spark, []), count_links=count_links
        ).collect()
        == []
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        cluster_by_jaccard(make_documents_df(spark, []), threshold=0)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 600),
    st.sampled_from([50, 80, 85, 100]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_required_signature_count(
    n_common, threshold_pct, split_ratio, seed
):
    n_different = n_common * 100 // threshold_pct - n_common
    elements = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_different, np.uint64
    )
    n_left_only = round(n_different * split_ratio)
    pair = [
        np.sort(elements[: n_left_only + n_common]),
        np.sort(elements[n_left_only:]),
    ]
    scheme = PartEnum(Fraction(threshold_pct, 100))
    result = scheme.signatures(
        Ragged(
            np.concatenate(pair), lengths_to_bounds([len(values) for values in pair])
        )
    )
    is_shared = np.isin(result.values, result.values[result.rows == 1]) & (
        result.rows == 0
    )
    assert any(
        count >= scheme.matches[band]
        for band, count in Counter(result.bands[is_shared]).items()
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(8).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long")).table
    assert dict(result.collect()) == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(100, 140), 200], 100
    )


def test_connected_components_size_estimate_stays_bounded_across_iterations(spark):
    result = connected_components(
        spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    ).table
    assert result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20
