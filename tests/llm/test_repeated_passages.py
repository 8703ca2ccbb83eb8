import random
from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coopwatch.llm import sorted_runs
from coopwatch.llm.sorted_runs import LoserTree, front_encode, front_decode
from coopwatch.llm.substring_dedup import remove_repeated_windows
from coopwatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    WORD_PATTERN,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)


def brute_force_repeated_spans(
    sequences: list[Sequence], window: int
) -> list[tuple[tuple, list]]:
    """For each sequence, return the maximal spans covered by repeated windows and the items outside those spans."""
    ngram_lists = [
        [items[start : start + window] for start in range(len(items) - window + 1)]
        for items in sequences
    ]
    ngram_counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    results = []
    for items, ngrams in zip(sequences, ngram_lists):
        removed_mask = [False] * len(items)
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(items)), removed_mask.__getitem__)
            if is_removed
        ]
        retained = [
            item for item, is_removed in zip(items, removed_mask) if not is_removed
        ]
        results.append((tuple((run[0], run[-1] + 1) for run in runs), retained))
    return results


def assert_words_match(docs, rows, window, **options):
    tokenized_docs = [tuple(WORD_PATTERN.findall(text or "")) for _, text in rows]
    expected = Counter(
        (doc_id, len(words), len(words) - len(retained), spans, " ".join(retained))
        for (doc_id, _), words, (spans, retained) in zip(
            rows, tokenized_docs, brute_force_repeated_spans(tokenized_docs, window)
        )
    )
    actual = remove_repeated_windows(docs, window, **options).collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(map(tuple, row.removed)),
            row.kept_text,
        )
        for row in actual
    )
    return actual


def assert_bytes_match(docs, rows, window, **options):
    contents = [(text or "").encode() for _, text in rows]
    expected = Counter(
        (doc_id, len(content), len(content) - len(retained), spans, bytes(retained))
        for (doc_id, _), content, (spans, retained) in zip(
            rows, contents, brute_force_repeated_spans(contents, window)
        )
    )
    actual = remove_repeated_bytes(docs, window, **options).collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed)),
            bytes(row.kept_bytes),
        )
        for row in actual
    )
    return actual


def make_repeated_passage_corpus():
    rng = random.Random(1)
    original = random_text(rng, 300)
    passage = random_text(rng, 80).split(" ")
    texts = [apply_random_edits(rng, original, n_edits) for n_edits in range(12)]
    for length in range(15, 45):
        start = rng.randrange(30)
        texts.append(
            f"{random_text(rng, length)} {' '.join(passage[start : start + length])} {random_text(rng, 20)}"
        )
    repeated = random_text(rng, 35)
    texts += [
        f"{repeated} and {repeated}",
        "\n ".join(passage),
        f"{random_text(rng, 70_000)} {original} {random_text(rng, 10)}",
    ]
    return [*enumerate(texts), *make_edge_case_documents()]


def make_two_letter_corpus(separator: str):
    """Generate texts over a two-letter alphabet, so windows of about 12 letters form overlapping and adjacent repeats."""
    rng = random.Random(2)
    return [
        (doc_id, separator.join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(80)
    ]


@pytest.mark.parametrize(
    "assert_match, window", [(assert_words_match, 35), (assert_bytes_match, 200)]
)
def test_dedup_handles_duplicates_shared_passages_and_edge_cases(
    spark, assert_match, window
):
    rows = make_repeated_passage_corpus()
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "ranges", "cut", "N_REMOVED"
    )
    actual = assert_match(docs, rows, window)
    assert {(row["ranges"], row["row"], row["a.b"]) for row in actual} == {
        ("mine",) * 3
    }


@pytest.mark.parametrize("window, first_length", [(13, 2), (1, 9)])
def test_word_dedup_handles_random_repeats(spark, window, first_length):
    rows = make_two_letter_corpus(" ")
    assert_words_match(
        make_documents_df(spark, rows), rows, window, first_length=first_length
    )


@pytest.mark.parametrize("bucket_suffixes", [50_000, 120])
def test_byte_dedup_handles_random_repeats_with_and_without_anchor_skew(
    spark, bucket_suffixes
):
    rows = make_two_letter_corpus("")
    assert_bytes_match(
        make_documents_df(spark, rows), rows, 13, bucket_suffixes=bucket_suffixes
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(random.Random(3), 100)[:150].ljust(150) * 2
    rows = [(1, text[:150]), (2, text[150:]), (3, text[:250])]
    assert [
        row.n_removed
        for row in assert_bytes_match(
            make_documents_df(spark, rows).coalesce(1), rows, 200
        )
    ] == [0, 0, 0]


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


@given(st.lists(st.lists(st.text("ab", max_size=6).map(str.encode)), max_size=9))
def test_loser_tree_sorts_and_finds_common_prefixes(lists):
    merged = list(
        LoserTree(
            [
                front_encode((string, string) for string in sorted(strings))
                for strings in lists
            ]
        )
    )
    expected = sorted(string for strings in lists for string in strings)
    assert (
        list(front_decode(merged)) == [payload for _, _, payload in merged] == expected
    )
    assert [prefix_len for prefix_len, _, _ in merged] == [
        len(commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_loser_tree_skips_comparing_known_prefixes(monkeypatch):
    rng, original_common_prefix, n_compared = (
        random.Random(4),
        sorted_runs.common_prefix,
        0,
    )
    runs = [
        list(
            front_encode(sorted((b"x" * 500 + rng.randbytes(3), 0) for _ in range(50)))
        )
        for _ in range(8)
    ]

    def common_prefix_spy(left, right, known_len):
        nonlocal n_compared
        n_compared += original_common_prefix(left, right, known_len) - known_len
        return original_common_prefix(left, right, known_len)

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    merged = list(LoserTree(runs))
    assert n_compared == sum(entry[0] for entry in merged) - sum(
        entry[0] for run in runs for entry in run
    )
