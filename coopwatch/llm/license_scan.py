"""Detect licence names and notices with n-gram matching and diagonal voting.

Each document's word n-grams are joined to their offsets in the templates. Each hit votes for a *diagonal*: the
document position at which the template would start. Insertions and deletions shift the diagonal slightly, so nearby
diagonals are merged. The few candidate spans with enough votes are then verified by word-level alignment.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coopwatch.llm.arrays import (
    Ragged,
    TokenizedWords,
    chunk_batches,
    is_alphanumeric,
    lower_ascii,
    text_slices,
    window_hashes,
)
from coopwatch.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    ROW_STRUCT,
    document_keys,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from coopwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from coopwatch.operators.joins import Lookup
from coopwatch.runtime import materialize_with_metrics

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    tolerance: float = 0.25,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, the occurrences of ``templates`` in each document, sorted by ``start``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each match has the
    template's ``label`` and text (``template``), zero-based ``start`` and ``end`` word offsets, and a ``similarity``
    of 1 - edit distance / template word count. Every occurrence of a phrase is reported. A notice may have up to a
    ``tolerance`` fraction of its words substituted, inserted or deleted. If notices overlap, only the best is kept.

    Null or empty text has no words and no matches. Rows are scanned independently, regardless of their ids.
    """
    patterns = [_Pattern.of(template, ngram_size, tolerance) for template in templates]

    def verify_candidates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        n_words, matches = [], []
        for row_slice in text_slices(texts):
            words = _words(texts[row_slice])
            n_words.append(np.diff(words.bounds))
            for row_index, spans in enumerate(candidates[row_slice].to_pylist()):
                matches.append(
                    _verify_matches(words, row_index, spans, patterns) if spans else []
                )
        columns = [np.concatenate(n_words), pa.array(matches, pa.list_(_MATCH_TYPE))]
        return pa.StructArray.from_arrays(columns, fields=list(_SCAN_RESULT_TYPE))

    hits = _build_template_ngrams(docs.sparkSession, patterns).join(
        _extract_document_ngrams(docs, patterns)
    )
    rows = _candidates(hits).join(wrap_columns(docs, **document_keys()), "left")
    scan_udf = F.arrow_udf(verify_candidates, from_arrow_type(_SCAN_RESULT_TYPE))
    rows = rows.select(
        ROW_STRUCT,
        scan_udf(text_or_empty(f"{ROW_STRUCT}.text"), "candidates").alias("scan"),
    )
    return unwrap_columns(
        rows, n_words=F.col("scan.n_words"), matches=F.col("scan.matches")
    )


def _words(texts: pa.Array) -> TokenizedWords:
    return TokenizedWords(lower_ascii(Ragged.of_bytes(texts)), is_alphanumeric)


def _get_word_bytes(words: TokenizedWords, start: int, stop: int) -> list[bytes]:
    return (
        words.texts.slices(words.starts[start:stop], words.ends[start:stop])
        .to_binary()
        .to_pylist()
    )


@dataclass(frozen=True)
class _Pattern:
    """A tokenized template and its n-gram hashes."""

    template: LicenseTemplate
    words: list[bytes]
    gram_words: int
    grams: list[int]
    max_edits: int

    @classmethod
    def of(
        cls, template: LicenseTemplate, ngram_size: int, tolerance: float
    ) -> "_Pattern":
        words = _words(pa.array([template.text]))
        n_words = len(words.starts)
        if not n_words:
            raise ValueError(f"A template for {template.label} has no words")
        max_edits = 0 if template.is_phrase else int(n_words * tolerance)
        # Cap the n-gram size so that at least one n-gram still matches after max_edits edits.
        ngram_size = max(min(ngram_size, n_words // (max_edits + 1)), 1)
        ngrams = window_hashes(words.hashes(), ngram_size).view(np.int64).tolist()
        return cls(
            template, _get_word_bytes(words, 0, n_words), ngram_size, ngrams, max_edits
        )

    @property
    def min_votes(self) -> int:
        return len(self.grams) - self.gram_words * self.max_edits

    def occurrences(self, span: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, start, end) for the best alignment ending at each word of ``span``, if within ``max_edits``."""
        word_ids = {word: word_id for word_id, word in enumerate(self.words)}
        span_ids = np.array([word_ids.get(word, -1) for word in span])
        # Encode each DP cell as edits * edit_cost + start, so taking the minimum also propagates the start offset.
        edit_cost = len(span) + 1
        dp_row = np.arange(edit_cost)
        insertion_costs = dp_row * edit_cost
        for word in self.words:
            next_row = dp_row + edit_cost
            next_row[1:] = np.minimum(
                next_row[1:], dp_row[:-1] + edit_cost * (span_ids != word_ids[word])
            )
            dp_row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
        for end in np.flatnonzero(dp_row // edit_cost <= self.max_edits).tolist():
            yield *divmod(int(dp_row[end]), edit_cost), end


def _build_template_ngrams(spark: SparkSession, patterns: Sequence[_Pattern]) -> Lookup:
    """Build an inverted index from each n-gram hash (``gram``) to its occurrences in the templates (``places``)."""
    postings = {}
    for pattern_id, pattern in enumerate(patterns):
        for offset, ngram in enumerate(pattern.grams):
            postings.setdefault(ngram, []).append(
                (pattern_id, offset, pattern.max_edits, pattern.min_votes)
            )
    schema = "gram long, places array<struct<pattern: int, offset: int, max_edits: int, min_votes: int>>"
    return Lookup(
        spark.createDataFrame(list(postings.items()), schema).coalesce(1),
        ["gram"],
        len(postings),
    )


def _extract_document_ngrams(
    docs: DataFrame, patterns: Sequence[_Pattern]
) -> DataFrame:
    """Return the n-gram hash (``gram``) at each document ``position``, for every n-gram size the templates use."""
    ngram_sizes = sorted({pattern.gram_words for pattern in patterns})

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            words = _words(batch["text"])
            hashes = words.hashes()
            doc_starts = words.bounds[:-1]
            for ngram_size in ngram_sizes:
                all_windows = Ragged(
                    window_hashes(hashes, ngram_size).view(np.int64), words.bounds
                )
                ngrams = all_windows.slices(
                    doc_starts,
                    np.maximum(words.bounds[1:] - ngram_size + 1, doc_starts),
                )
                yield batch.select(DOCUMENT_KEY_COLUMNS).append_column(
                    "grams", ngrams.to_lists()
                )

    keys = [column.alias(name) for name, column in document_keys().items()]
    texts = docs.select(*keys, text_or_empty().alias("text"))
    doc_ngrams = texts.mapInArrow(
        hash_ngrams, "doc_key long, text_key long, grams array<long>"
    )
    return doc_ngrams.select(
        *DOCUMENT_KEY_COLUMNS, F.posexplode("grams").alias("position", "gram")
    )


def _candidates(hits: DataFrame) -> Lookup:
    """Return each document's diagonal bands (``pattern``, ``first``, ``last``) that reach the vote threshold."""
    votes = hits.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "position", "inline(places)"
    ).withColumn("diagonal", F.expr("position - offset"))
    diagonals = votes.groupBy(
        *DOCUMENT_KEY_COLUMNS, "pattern", "max_edits", "min_votes", "diagonal"
    ).count()
    diagonal_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "pattern").orderBy(
        "diagonal"
    )
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "max_edits"
    )
    banded = diagonals.repartition(*DOCUMENT_KEY_COLUMNS).withColumn(
        "is_apart", is_new_band
    )
    banded = banded.withColumn("band", F.count_if("is_apart").over(diagonal_window))
    bands = banded.groupBy(*DOCUMENT_KEY_COLUMNS, "pattern", "min_votes", "band")
    spans = bands.agg(
        F.min("diagonal").alias("first"),
        F.max("diagonal").alias("last"),
        F.sum("count").alias("votes"),
    )
    candidates_agg = F.collect_list(F.struct("pattern", "first", "last")).alias(
        "candidates"
    )
    candidates, (n_spans,) = materialize_with_metrics(
        spans.where("votes >= min_votes")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(candidates_agg),
        F.expr("coalesce(sum(size(candidates)), 0)"),
    )
    return Lookup(candidates, DOCUMENT_KEY_COLUMNS, n_spans)


def _verify_matches(
    words: TokenizedWords,
    row_index: int,
    candidates: list[dict],
    patterns: Sequence[_Pattern],
) -> list[dict]:
    doc_start = int(words.bounds[row_index])
    n_words = int(words.bounds[row_index + 1] - words.bounds[row_index])
    alignments = []
    for candidate in candidates:
        pattern = patterns[candidate["pattern"]]
        span_start = max(candidate["first"] - pattern.max_edits, 0)
        span_end = min(
            candidate["last"] + len(pattern.words) + pattern.max_edits, n_words
        )
        for edits, start, end in pattern.occurrences(
            _get_word_bytes(words, doc_start + span_start, doc_start + span_end)
        ):
            alignments.append(
                (
                    edits / len(pattern.words),
                    span_start + start,
                    span_start + end,
                    candidate["pattern"],
                )
            )

    matches, is_covered = [], np.zeros(n_words, bool)
    for distance, start, end, pattern_id in sorted(alignments):
        template = patterns[pattern_id].template
        if not template.is_phrase:
            if is_covered[start:end].any():
                continue
            is_covered[start:end] = True
        matches.append((start, end, template.label, template.text, 1 - distance))
    return [
        dict(zip(["start", "end", "label", "template", "similarity"], match))
        for match in sorted(matches)
    ]
