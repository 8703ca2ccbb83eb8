"""Detect and redact credentials using fixed regex patterns and a randomness score.

The scan uses only built-in row-level expressions, so it requires no shuffle.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopwatch.llm.frames import (
    BLOCK_CHARACTERS,
    split_into_blocks,
    eval_once,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from coopwatch.llm.markov import MarkovModel

RANDOM_KIND = "random"

# Patterns for a value assigned to a credential keyword, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_PATTERN = r"[0-9a-f]{32,}"

_MIN_ASSIGNED_LENGTH = 8
# Strings with fewer distinct characters, such as separator lines and padding, are neither words nor random.
_MIN_DISTINCT_CHARS = 6
_TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"


def secret_spans(
    text: Column, model: MarkovModel, min_length: int = 16, min_log_ratio: float = 12.0
) -> Column:
    """Return the spans of the secrets in a non-null text.

    Each span has ``start``, ``end`` (in code points, end exclusive), ``kind`` and ``value_start``. Spans are sorted by
    ``start``, with ties broken by kind in this order: ``assign`` (from the keyword to the end of a value of at least
    eight characters), ``access``, ``hex``, and ``random`` (a run of at least ``min_length`` token characters with a
    log-likelihood ratio of at least ``min_log_ratio``). Only spans of different kinds can overlap.
    """
    token_pattern = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"

    def extract_assigned_value(match: Column) -> Column:
        value = F.regexp_extract(match, ASSIGNMENT_PATTERN, 2)
        return F.when(F.length(value) >= _MIN_ASSIGNED_LENGTH, value)

    def extract_random_token(match: Column) -> Column:
        steps = F.sequence(F.lit(2), F.lit(_MIN_DISTINCT_CHARS))
        has_enough_distinct_chars = (
            F.aggregate(
                steps, match, lambda acc, _: F.replace(acc, F.left(acc, F.lit(1)))
            )
            != ""
        )
        return F.when(
            has_enough_distinct_chars
            & (model.log_likelihood_ratio(match) >= min_log_ratio),
            match,
        )

    detectors = {
        "assign": (ASSIGNMENT_PATTERN, extract_assigned_value),
        "access": (ACCESS_KEY_PATTERN, lambda match: match),
        "hex": (HEX_PATTERN, lambda match: match),
        RANDOM_KIND: (token_pattern, extract_random_token),
    }
    spans = F.concat(
        *(
            _find_match_spans(text, rank, kind, *detectors[kind])
            for rank, kind in enumerate(detectors)
        )
    )
    return F.transform(F.sort_array(spans), lambda span: span.dropFields("rank"))


def find_secrets(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Add a ``secrets`` column with each text's :func:`secret_spans`. Null texts have no secrets, and ids are not used."""
    return docs.withColumn("secrets", secret_spans(text_or_empty(), model))


def redact_secrets(
    docs: DataFrame, model: MarkovModel, placeholder: str = "<redacted>"
) -> DataFrame:
    """Replace each secret value in ``text`` with ``placeholder`` and add an ``n_secrets`` column.

    Overlapping or adjacent values share one placeholder, and the keyword of an assignment is preserved. Texts without
    secrets, including null texts, are unchanged.
    """
    wrapped = wrap_columns(
        docs, text=F.col("text"), spans=secret_spans(text_or_empty(), model)
    )
    value_spans = F.transform(
        "spans",
        lambda span: F.struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    redacted = eval_once(
        F.sort_array(value_spans),
        lambda sorted_spans: _replace_spans(F.col("text"), sorted_spans, placeholder),
    )
    return unwrap_columns(
        wrapped,
        text=F.when(F.size("spans") > 0, redacted).otherwise(F.col("text")),
        n_secrets=F.size("spans"),
    )


def _find_match_spans(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    extract_value: Callable[[Column], Column],
) -> Column:
    """Return the spans of the ``pattern`` matches that contain a secret.

    ``extract_value`` returns the secret, which must be a suffix of the match, or null to discard the match. Offsets
    are computed as prefix sums of the lengths of the matches and the gaps before them.
    """

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            (end - F.length(extract_value(match))).alias("value_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        return F.filter(
            F.zip_with(matches, ends, build_span),
            lambda span: span["value_start"].isNotNull(),
        )

    return eval_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Doubling the stride takes O(n log n) steps, whereas appending one element at a time would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: F.coalesce(combine(value, F.get(acc, i - stride)), value),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return eval_once(values, scan)


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each contiguous region of ``text`` covered by ``spans`` with ``placeholder``.

    ``spans`` must be sorted by ``start`` in ascending order.
    """

    def rebuild_text(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                (position / BLOCK_CHARACTERS).cast("int") for position in (start, end)
            )
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return F.substr(block_text, start % BLOCK_CHARACTERS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            is_new_region = (i == 0) | (span["start"] > previous_end)
            return F.when(
                is_new_region,
                F.concat(slice_text(previous_end, span["start"]), F.lit(placeholder)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    ends = _prefix_scan(spans["end"], F.greatest)
    return eval_once(
        split_into_blocks(text),
        lambda blocks: eval_once(ends, lambda max_ends: rebuild_text(blocks, max_ends)),
    )
