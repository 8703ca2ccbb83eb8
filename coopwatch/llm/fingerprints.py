"""Spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", SIGIR 2008), in built-in functions only.

Common words mark running prose and are rare in menus and advertisements. A signature is such an *anchor* with the
chain of content words that follows it, and a text's fingerprint is the set of its signatures.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopwatch.llm.frames import eval_once, store, text_or_empty

# Articles, auxiliaries, conjunctions and prepositions of English, German, Spanish and French.
STOPWORDS = """
    a an and are as at be by for from has have in is it of on or that the this to was were with
    als auf das dem den der des die ein eine einer für im ist mit nicht sich und von zu
    al con de del el en es la las los no para por que se su un una y
    au avec dans du est et le les pas pour qui sur une
""".split()

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Running prose hardly ever has so many content words in a row with at most one common word among them.
_STOPWORD_GAP_WORDS = 32
_SIGNATURE_DIGITS = 12
_EPSILON = 1e-9


def spot_signatures(
    text: Column,
    common_words: Sequence[str] = STOPWORDS,
    chain_length: int = 2,
    spot_distance: int = 1,
) -> Column:
    """The ascending, distinct 48-bit signatures of a text, whose words are lower-cased runs of letters and digits.

    A chain takes every ``spot_distance``-th content word after its anchor, up to ``chain_length`` of them. The start
    of the text is an anchor too. A chain also starts at every content word of a *bare* stretch: 32 or more of them
    with at most one stray common word in between, or a whole text without any. A text without words, of which null
    is one, is its own single signature. So no fingerprint is empty.
    """

    def of_words(words: Column, content: Column, spots: Column) -> Column:
        def chain(anchor: Column, following: Column) -> Column:
            links = (
                F.get(content, following + link * spot_distance - 1)
                for link in range(1, chain_length + 1)
            )
            return F.xxhash64(anchor, *links)

        # All words before the k-th anchor are content words, except for k of them.
        anchored = F.transform(spots, lambda spot, k: chain(words[spot], spot - k))
        unanchored = F.transform(
            _stopword_gap_positions(spots, F.size(content)),
            lambda position: chain(F.lit(""), position),
        )
        chains = F.concat(F.array(chain(F.lit(""), F.lit(0))), anchored, unanchored)
        return F.when(F.size(words) > 0, chains).otherwise(F.array(F.xxhash64(text)))

    def of_text(words: Column) -> Column:
        # Hashed here, once, since any number of anchors may lead to the same word.
        content = F.transform(
            F.filter(words, lambda word: ~word.isin(*common_words)),
            lambda word: F.xxhash64(word),
        )
        marks = F.transform(
            words, lambda word, position: F.when(word.isin(*common_words), position)
        )
        parts = F.struct(
            content.alias("content"),
            F.filter(marks, lambda mark: mark.isNotNull()).alias("spots"),
        )
        return eval_once(
            parts, lambda found: of_words(words, found["content"], found["spots"])
        )

    text = F.coalesce(text, F.lit(""))
    hashes = eval_once(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), of_text
    )
    shortened = F.transform(
        hashes, lambda value: F.shiftrightunsigned(value, 64 - 4 * _SIGNATURE_DIGITS)
    )
    return F.sort_array(F.array_distinct(shortened))


def _stopword_gap_positions(spots: Column, n_content: Column) -> Column:
    """The positions among the content words that lie in a bare stretch, some of them twice."""

    def around(_: Column, k: Column) -> Column:
        start = F.coalesce(F.get(spots, k - 1) - (k - 1), F.lit(0))
        end = F.coalesce(F.get(spots, k + 1) - (k + 1), n_content)
        return F.when(end - start >= _STOPWORD_GAP_WORDS, F.sequence(start, end - 1))

    stretches = F.filter(
        F.transform(spots, around), lambda stretch: stretch.isNotNull()
    )
    return F.when(F.size(spots) > 0, F.flatten(stretches)).otherwise(
        F.sequence(F.lit(0), n_content - 1)
    )


def format_fingerprint(signatures: Column) -> Column:
    """A fingerprint as hexadecimal numbers with commas between them."""
    numbers = F.transform(
        signatures, lambda value: F.lpad(F.hex(value), _SIGNATURE_DIGITS, "0")
    )
    return F.lower(F.array_join(numbers, ","))


def length_partition(signatures: Column, threshold: float) -> Column:
    """Partitions by set length, so wide that sets which reach ``threshold`` lie in the same or in adjacent ones."""
    return F.floor(F.log(F.size(signatures)) / (_EPSILON - math.log(threshold)))


def jaccard_similarity(one: Column, other: Column, threshold: float) -> Column:
    """The Jaccard similarity of two fingerprints, or 0 at once if their lengths rule out ``threshold``."""
    shorter = F.least(F.size(one), F.size(other))
    longer = F.greatest(F.size(one), F.size(other))
    are_adjacent = (
        F.abs(length_partition(one, threshold) - length_partition(other, threshold))
        <= 1
    )
    jaccard = eval_once(
        F.size(F.array_intersect(one, other)),
        lambda shared: shared / (shorter + longer - shared),
    )
    return F.when(are_adjacent & (shorter / longer >= threshold), jaccard).otherwise(
        0.0
    )


def find_similar(
    probes: DataFrame, archive: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """``probe_id``, ``doc_id`` and ``likeness`` of all documents in ``archive`` that reach ``threshold`` with a probe.

    On either side the smallest id stands for all documents with one fingerprint; it is null if they have no ids.
    A probe looks only in the adjacent length partitions, and only for its rarest signatures: as many that a document
    which has none of them cannot reach the threshold.
    """
    wanted = _deduplicate_fingerprints(probes)
    stored = _deduplicate_fingerprints(archive)

    def postings(fingerprints: DataFrame) -> DataFrame:
        partition = length_partition(F.col("signatures"), threshold).alias("partition")
        sized = fingerprints.select(
            "digest", "signatures", partition, F.size("signatures").alias("size")
        )
        return sized.select(
            "digest", "partition", "size", F.explode("signatures").alias("signature")
        )

    index = postings(stored).drop("size")
    rarity = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.asc_nulls_first("count"), "signature")
    )
    ranked = (
        postings(wanted)
        .join(index.groupBy("signature").count(), "signature", "left")
        .withColumn("rarity", rarity)
    )
    sought = ranked.filter(
        F.col("rarity") <= F.col("size") * (1 - threshold + _EPSILON) + 1
    ).selectExpr(
        "digest AS probe_digest",
        "signature",
        "explode(sequence(partition - 1, partition + 1)) AS partition",
    )
    pairs = (
        sought.join(index, ["signature", "partition"])
        .select("probe_digest", "digest")
        .distinct()
    )
    probed = wanted.toDF("probe_digest", "probe_id", "probe_signatures")
    pairs = pairs.join(probed, "probe_digest").join(stored, "digest")
    scored = pairs.withColumn(
        "likeness",
        jaccard_similarity(F.col("probe_signatures"), F.col("signatures"), threshold),
    )
    return scored.filter(F.col("likeness") >= threshold).select(
        "probe_id", "doc_id", "likeness"
    )


def _deduplicate_fingerprints(docs: DataFrame) -> DataFrame:
    groups = docs.groupBy(spot_signatures(text_or_empty()).alias("signatures")).agg(
        F.min("doc_id").alias("doc_id")
    )
    digest = F.unhex(F.md5(format_fingerprint(F.col("signatures")))).alias("digest")
    return store(groups.select(digest, "doc_id", "signatures"), "fingerprints")
