import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coopwatch.llm.packing import attention_cost, balance, pack_documents
from coopwatch.llm.tokens import WordCachingTokenizer
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,sté9ª🐔",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_pair(request, vocabulary):
    tokenizer_json = Path(vocabulary).with_name(request.param).read_text("utf-8")
    return WordCachingTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_caching_tokenizer_matches_reference_token_ids(tokenizer_pair, texts):
    caching_tokenizer, reference_tokenizer = tokenizer_pair
    token_ids = caching_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [token_ids[i].tolist() for i in range(len(token_ids))] == expected


def test_packs_each_token_exactly_once_into_full_contiguous_sequences(
    spark, vocabulary
):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = [
        *((i, random_text(rng, rng.randrange(120))) for i in range(300)),
        (300, random_text(rng, 20_000)),
    ]
    rows += make_edge_case_documents()
    docs = with_clashing_columns(make_documents_df(spark, rows), "pool", "length")
    chunks = pack_documents(
        docs, vocabulary, end_id=1, capacity=256, pool_bytes=150_000
    ).collect()

    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(token_ids), *item) for item in enumerate(token_ids)
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        token_ids = np.frombuffer(chunk.token_ids, "<u4").tolist()
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *item)
            for item in enumerate(token_ids, chunk.start)
        )
        assert (chunk.offset, chunk.length) == (
            sequence_lengths[chunk.sequence_id],
            len(token_ids),
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert actual == expected
    assert max(sequence_lengths.values()) == 256
    assert 256 * len(sequence_lengths) - expected.total() < 3 * 256


def test_empty_table(spark, vocabulary):
    assert (
        pack_documents(make_documents_df(spark, []), vocabulary, end_id=1).collect()
        == []
    )


def test_balance_selects_sequence_by_attention_cost_not_token_count():
    # Before the last chunk is assigned, sequence 0 has 8 tokens (cost 18.7) and sequence 1 has 9 (cost 15.8).
    assignments = [
        (sequence_id, length)
        for sequence_id, *_, length in balance([4, 8, 2, 5], 12, 1)
    ]
    assert assignments == [(0, 8), (1, 5), (1, 4), (1, 2)]


def test_max_sequence_cost_is_near_optimal_and_beats_concatenation():
    lengths = np.random.default_rng(1).lognormal(5, 0.8, 3000).astype(int).clip(1, 1200)
    balanced_costs = Counter()
    concat_costs = Counter()
    for sequence_id, *_, length in balance(lengths.tolist(), 2048, 128):
        balanced_costs[sequence_id] += attention_cost(length, 128)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048))
    for start, length in zip(boundaries, np.diff(boundaries)):
        concat_costs[start // 2048] += attention_cost(length, 128)
    assert len(balanced_costs) == len(concat_costs)
    # A full sequence containing the longest document costs least when the remainder is single-token chunks.
    lower_bound = attention_cost(1200, 128) + (2048 - 1200)
    assert (
        max(balanced_costs.values())
        < 1.02 * lower_bound
        < 1.1 * lower_bound
        < max(concat_costs.values())
    )
