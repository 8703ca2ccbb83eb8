import random

import pytest
import regex
from pyspark.sql import functions as F

from coopwatch.llm.fingerprints import (
    STOPWORDS,
    format_fingerprint,
    find_similar,
    jaccard_similarity,
    spot_signatures,
)
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    random_words,
    make_edge_case_documents,
    with_clashing_columns,
)


def random_text_with_stopwords(rng: random.Random, n_words: int) -> str:
    stopwords = ["the", "of", "Und", "la"]
    return " ".join(
        rng.choice(stopwords) if rng.random() < 0.3 else word
        for word in random_words(rng, n_words)
    )


def brute_force_spot_signatures(
    text: str | None, chain_length: int = 2, spot_distance: int = 1
) -> frozenset:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    anchors = [
        (word, position + 1) for position, word in enumerate(words) if word in STOPWORDS
    ]
    anchors = (
        [("", 0), *anchors]
        if anchors
        else [("", position) for position in range(len(words))]
    )
    content_positions = [
        position for position, word in enumerate(words) if word not in STOPWORDS
    ]
    windows = [
        content_positions[offset : offset + 32]
        for offset in range(len(content_positions) - 31)
    ]
    fallback_positions = {
        position
        for window in windows
        if window[-1] - window[0] <= 32
        for position in window
    }
    anchors += [("", position) for position in fallback_positions]
    chains = set()
    for anchor, start in anchors:
        content_words = [
            word for word in words[start : start + 500] if word not in STOPWORDS
        ]
        chains.add(
            (anchor, *content_words[spot_distance - 1 :: spot_distance][:chain_length])
        )
    return frozenset(chains or [text or ""])


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("chain_length, spot_distance", [(2, 1), (3, 2)])
def test_similarity_matches_brute_force(spark, chain_length, spot_distance):
    rng = random.Random(0)
    texts = [random_text_with_stopwords(rng, length) for length in (5, 30, 200, 5_000)]
    pairs = [(text, apply_random_edits(rng, text, 4)) for text in texts] + [
        (text, text) for _, text in make_edge_case_documents()
    ]
    pairs += [
        (texts[1], texts[2]),
        (None, ""),
        ("?", "!"),
        ("The cat. Sat", "the CAT sat"),
        ("the of the", "of"),
    ]
    left, right = (
        spot_signatures(F.col(name), STOPWORDS, chain_length, spot_distance)
        for name in "ab"
    )
    signatures = spark.createDataFrame(pairs, "a string, b string").select(
        left.alias("a"), right.alias("b")
    )
    result = signatures.select(
        F.size("a"),
        jaccard_similarity(signatures.a, signatures.b, 0.01),
        format_fingerprint(signatures.a) == format_fingerprint(signatures.b),
    )
    expected_signatures = [
        [
            brute_force_spot_signatures(text, chain_length, spot_distance)
            for text in pair
        ]
        for pair in pairs
    ]
    assert list(map(tuple, result.collect())) == [
        (len(a), jaccard(a, b), a == b) for a, b in expected_signatures
    ]


@pytest.mark.parametrize("strays", [[0], [7], [150], [300], [40, 45, 200]])
def test_signatures_cover_full_text_with_sparse_stopwords(spark, strays):
    # Synthetic numbered words in a language not covered by STOPWORDS; `strays` lists where to insert a stopword.
    words = [f"слово{number}" for number in range(300)]

    def build_text(edit_position: int | None = None) -> str:
        edited_words = [
            "другое" if i == edit_position else word for i, word in enumerate(words)
        ]
        return " ".join(
            f"de {word}" if i in strays else word
            for i, word in enumerate([*edited_words, ""])
        )

    variants = [" ".join(words), *map(build_text, range(300))]
    pairs = spark.createDataFrame(
        [(build_text(), variant) for variant in variants], "a string, b string"
    )
    signatures = pairs.select(
        *(spot_signatures(F.col(name)).alias(name) for name in "ab")
    )
    no_stopwords_score, *edited_scores = [
        row[0]
        for row in signatures.select(
            jaccard_similarity(signatures.a, signatures.b, 0.01)
        ).collect()
    ]
    assert no_stopwords_score == 300 / (300 + len(strays))
    assert all(0.95 < score < 1 for score in edited_scores)


@pytest.mark.parametrize("n_bare, n_added", [(30, 0), (31, 33), (200, 202)])
def test_long_span_without_stopwords_adds_signature_per_word(spark, n_bare, n_added):
    span = " ".join(f"x{number}" for number in range(n_bare))
    text = f"the hen of the farm and {span} in spring with the fox"
    assert (
        spark.range(1).select(F.size(spot_signatures(F.lit(text)))).first()[0]
        == 8 + n_added
    )


def test_similarity_is_zero_when_length_ratio_is_below_threshold(spark):
    shorter = F.lit([1, 2])
    longer = F.lit([1, 2, 3, 4, 5])
    result = spark.range(1).select(
        jaccard_similarity(shorter, longer, 0.4),
        jaccard_similarity(shorter, longer, 0.5),
    )
    assert tuple(result.first()) == (0.4, 0.0)


def test_search_finds_all_similar_documents(spark):
    rng = random.Random(1)
    originals = [
        random_text_with_stopwords(rng, rng.randint(30, 200)) for _ in range(12)
    ]
    corpus = [
        apply_random_edits(rng, text[: rng.randint(len(text) // 3, len(text))], 3)
        for text in originals
        for _ in range(8)
    ]
    queries, corpus = [*enumerate(originals), (50, None)], [
        *enumerate([*corpus, corpus[0], None, ""])
    ]
    representatives = {
        brute_force_spot_signatures(text): doc_id for doc_id, text in reversed(corpus)
    }
    expected = {
        (query_id, doc_id, jaccard(brute_force_spot_signatures(text), doc_signatures))
        for query_id, text in queries
        for doc_signatures, doc_id in representatives.items()
        if jaccard(brute_force_spot_signatures(text), doc_signatures) >= 0.5
    }
    result = find_similar(
        make_documents_df(spark, queries),
        with_clashing_columns(make_documents_df(spark, corpus), "signatures"),
    )
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert 20 < len(expected) < len(corpus)


def test_empty_table(spark):
    assert (
        find_similar(
            make_documents_df(spark, []), make_documents_df(spark, [])
        ).collect()
        == []
    )
