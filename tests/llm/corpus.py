"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

Document = tuple[int | None, str | None]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vé",
        "dor",
        "ni",
        "Pel",
        "ßo",
        "gra",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents covering null, blank and unusual texts, and null, duplicate and extreme ids."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "ONE "),
        (9006, "\x00 a b   🐔🐔 İ \x1c"),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, random_text(rng, 50)),
        (9008, random_text(rng, 50)),
        (None, random_text(rng, 50)),
        (None, duplicate_text + " tail"),
        (None, None),
        (-(2**63), "x" * 3000),
        (2**63 - 1, "ab " * 400),
    ]


def make_documents_df(spark: SparkSession, rows: list[Document]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the columns in ``names`` and columns that collide with operator internals, all set to "mine"."""
    internal_cols = [
        "row",
        "start",
        "content",
        "digest",
        "node",
        "count",
        "doc_key",
        "text_key",
        "a.b",
    ]
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in [*internal_cols, *names])
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component. Nodes are indices into ``ids``."""
    components = {node: {node} for node in range(len(ids))}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [
        min((ids[i] for i in components[node] if ids[i] is not None), default=None)
        for node in components
    ]
