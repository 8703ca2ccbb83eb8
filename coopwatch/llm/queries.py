"""Queries that run the corpus operators on the tables in a data directory and summarize results as counts and digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coopwatch.llm.embedding_dedup import cluster_embeddings
from coopwatch.llm.frames import null_safe_key, store
from coopwatch.llm.jaccard_join import cluster_by_jaccard
from coopwatch.llm.license_scan import scan_licenses
from coopwatch.llm.license_templates import LICENSE_NAMES
from coopwatch.llm.markov import MarkovModel, generate_labelled_samples
from coopwatch.llm.mixing import cyclic_weights, mix_sources
from coopwatch.llm.packing import pack_documents
from coopwatch.llm.secret_scan import RANDOM_KIND, find_secrets
from coopwatch.llm.substring_dedup import remove_repeated_windows
from coopwatch.llm.suffix_dedup import remove_repeated_bytes
from coopwatch.llm.toxicity import classify_toxicity
from coopwatch.operators.joins import Lookup
from coopwatch.sources.catalog import table_path

END_OF_DOCUMENT_ID = 1


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out for classifier evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels", "doc_id", "toxic").filter(~is_held_out())


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and cluster at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(
        read(spark, data_dir, "embeddings", "vec_id", "embedding"), 0.9
    ).drop("embedding")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 35-word sequences and return per-document counts and a digest of the remaining text."""
    deduplicated = remove_repeated_windows(
        read(spark, data_dir, "documents", "doc_id", "text"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at 0.5 (``predicted``) and at its language's threshold."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    scored = classify_toxicity(
        docs, load_training_labels(spark, data_dir), keep_text=False
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled (``taken``) per document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "source")
    mixture = mix_sources(docs, cyclic_weights(docs))
    source_key = null_safe_key(F.col("source")).alias("key")
    document_key = F.struct("doc_id", "source", "lot").alias("document")
    copy_counts = mixture.rows.groupBy(document_key).agg(
        F.size(F.collect_set("epoch")).alias("copies")
    )
    targets = Lookup.of(
        mixture.targets.select(source_key, "source_size", "target"), ["key"]
    )
    joined = targets.join(mixture.sizes.select("*", source_key, document_key)).join(
        store(copy_counts, "copies"), "document", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(copies, 0) AS taken",
        "source",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return cluster_by_jaccard(
        read(spark, data_dir, "documents", "doc_id", "text"), 4, 0.85
    ).drop("text")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return per-document counts and a digest of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read(spark, data_dir, "documents", "doc_id", "text"), window=200
    )
    n_spans = _array_size(F.col("removed")).alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    chunks = pack_documents(
        docs, get_tokenizer_path(), end_id=END_OF_DOCUMENT_ID, capacity=2048
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize license matches per document.

    Reports where the three best-known licenses are named (*base*), all licenses found, and the top similarity score.
    """
    scanned = scan_licenses(read(spark, data_dir, "documents", "doc_id", "text"))
    matches = F.col("matches")
    base_matches = F.filter(
        matches,
        lambda match: match["template"].isin([name.text for name in LICENSE_NAMES]),
    )

    def format_labels(license_matches: Column) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(license_matches["label"])), ","
        )

    return scanned.select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the secrets matched by fixed patterns (*base*), plus all ``spans``."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    scanned = find_secrets(docs, MarkovModel.train(generate_labelled_samples(docs)))

    def count_secrets(kind: str) -> Column:
        return _array_size(
            F.filter("secrets", lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    base_digest = F.sha2(
        format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)), 256
    ).alias("base_sha256")
    counts = map(count_secrets, ["assign", "access", "hex"])
    return scanned.select(
        "doc_id", *counts, base_digest, format_spans(F.col("secrets")).alias("spans")
    )


def _array_size(items: Column) -> Column:
    return F.size(items).cast("long")
