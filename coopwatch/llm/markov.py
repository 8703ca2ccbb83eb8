"""Telling random strings from ordinary identifiers by two character Markov chains, in built-in functions only."""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopwatch.llm.frames import (
    split_into_blocks,
    eval_once,
    text_or_empty,
    total,
    uniform,
)
from coopwatch.operators.cuts import array_literal

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Words that identifiers in programs and settings are often made of.
IDENTIFIER_WORDS = """
    abstract access account action adapter address admin amount api application archive array async attribute
    authentication backup balance base batch buffer build button cache callback certificate change check class client
    column command component config connection content context controller count create current customer data database
    default delete description development directory document download element email enable engine error event
    exception export factory field file filter format function get group handler header helper http image import index
    initial input instance interface internal item java json key label language length library limit list load local
    login manager maximum message method minimum model module name network next number object option order output
    package page parameter parser path payment policy process production profile project property provider proxy public
    query queue quick read record release report request resource response result retry row schema search security
    service session set size source start state status storage stream string system table target template test text
    thread time type update upload user util validate value version view window worker write
""".split()

# State 0 is the start of a string or a character outside the alphabet.
_N_STATES = len(ALPHABET) + 1
_BACKOFF_WEIGHT = 0.02
_BACKOFF_COUNT = 20
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class MarkovModel:
    """For each pair of states, the log of how much likelier that step is in a random string than in an ordinary one."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> "MarkovModel":
        """Count the steps in all ``samples`` (``token``, ``is_random``); rows with a null are left out."""
        steps = samples.select(
            F.col("is_random").cast("boolean"),
            F.explode(_steps(F.col("token"))).alias("step"),
        )
        counts = {True: [0] * _N_STATES**2, False: [0] * _N_STATES**2}
        for is_random, step, count in (
            steps.dropna().groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][step] = count
        ratios = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(tuple(math.log(random / ordinary) for random, ordinary in ratios))

    def log_likelihood_ratio(self, token: Column) -> Column:
        table = F.expr(
            array_literal([f"{ratio:.4f}" for ratio in self.log_ratios], "double")
        )

        def of_blocks(blocks: Column) -> Column:
            def of_block(so_far: Column, k: Column) -> Column:
                steps = _steps(blocks[k], after=F.right(F.get(blocks, k - 1), F.lit(1)))
                return F.aggregate(
                    steps,
                    so_far,
                    lambda total_ratio, step: total_ratio + F.get(table, step),
                )

            return F.aggregate(
                F.transform(blocks, lambda _, k: k), F.lit(0.0), of_block
            )

        return eval_once(split_into_blocks(token), of_blocks)


def generate_labelled_samples(
    docs: DataFrame, sample_words: int = 50_000, seed: int = 0
) -> DataFrame:
    """Training samples for a corpus that has no labelled strings of its own.

    The ordinary ones are numbers, or words joined in the usual styles. About ``sample_words`` are built from whole
    documents drawn by hash and as many from ``IDENTIFIER_WORDS``. Each has a random counterpart: a digest, spelled in
    one of the alphabets that keys are issued in.
    """
    text = text_or_empty()
    share = sample_words * _BYTES_PER_WORD / max(total(docs, F.octet_length(text)), 1)
    drawn = (
        docs.filter(uniform(F.lit(seed), text) < share)
        .select(text.alias("text"))
        .distinct()
    )
    words = drawn.select(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{2,15}\b"), 0).alias(
            "words"
        )
    )
    written = words.selectExpr(
        "explode(transform(words, (word, position) -> slice(words, position + 1, 3))) AS parts"
    )

    vocabulary = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    picks = (
        F.pmod(F.hash(F.lit(seed), "id", F.lit(part)), F.lit(len(IDENTIFIER_WORDS)))
        for part in range(3)
    )
    coined = docs.sparkSession.range(sample_words).select(
        F.array(*(F.get(vocabulary, pick) for pick in picks))
    )

    rows = written.union(coined).withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "parts"), 1)
    )
    pair = F.array(
        _random_identifier(F.col("parts"), F.col("lot")), _random_string(F.col("lot"))
    )
    return rows.select(F.posexplode(pair).alias("kind", "token")).selectExpr(
        "token", "kind = 1 AS is_random"
    )


def _random_choice(lot: Column, *choices: Column) -> Column:
    return F.elt((lot % len(choices) + 1).cast("int"), *choices)


def _random_identifier(parts: Column, lot: Column) -> Column:
    capitalized = F.transform(parts, lambda part: F.initcap(part))
    number = F.right(
        F.shiftright(lot, 8).cast("string"), (F.shiftright(lot, 4) % 10 + 1).cast("int")
    )
    return _random_choice(
        lot,
        F.array_join(parts, ""),
        F.array_join(parts, "_"),
        F.array_join(parts, "-"),
        F.array_join(parts, "/"),
        F.upper(F.array_join(parts, "_")),
        F.array_join(capitalized, ""),
        F.concat(parts[0], F.array_join(F.slice(capitalized, 2, 2), "")),
        F.concat_ws("_", parts, number),
        F.concat_ws("-", number, capitalized, number),
        F.reverse(lot.cast("string")),
    )


def _random_string(lot: Column) -> Column:
    digest = F.sha2(lot.cast("string"), 256)
    base64 = F.base64(F.unhex(F.left(digest, F.lit(60))))
    base62 = F.translate(base64, "+/", "")
    return _random_choice(
        lot,
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    )


def _steps(token: Column, after: Column | None = None) -> Column:
    """The number of each pair of states that a string goes through, from the start or ``after`` some character."""

    def state(character: Column) -> Column:
        return F.instr(F.lit(ALPHABET), character)

    first = F.lit(0) if after is None else F.coalesce(state(after), F.lit(0))
    return eval_once(
        F.transform(F.regexp_extract_all(token, F.lit("(?s)."), 0), state),
        lambda path: F.transform(
            path,
            lambda reached, k: F.coalesce(F.get(path, k - 1), first) * _N_STATES
            + reached,
        ),
    )


def _transition_probabilities(counts: list[int]) -> list[float]:
    """Step probabilities, smoothed towards the frequencies of single characters."""
    arrivals = [sum(counts[state::_N_STATES]) + 1 for state in range(_N_STATES)]
    overall = [count / sum(arrivals) for count in arrivals]
    probabilities = []
    for state in range(_N_STATES):
        row = counts[state * _N_STATES : (state + 1) * _N_STATES]
        backoff = _BACKOFF_COUNT + _BACKOFF_WEIGHT * sum(row)
        probabilities += [
            (count + backoff * share) / (sum(row) + backoff)
            for count, share in zip(row, overall)
        ]
    return probabilities
