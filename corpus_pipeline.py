"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopwatch.llm.frames import store
from coopwatch.llm.jaccard_join import drop_near_duplicates
from coopwatch.llm.markov import MarkovModel, generate_labelled_samples
from coopwatch.llm.mixing import cyclic_weights, mix_sources
from coopwatch.llm.packing import pack_documents
from coopwatch.llm.queries import (
    END_OF_DOCUMENT_ID,
    read,
    get_tokenizer_path,
    load_training_labels,
)
from coopwatch.llm.secret_scan import redact_secrets
from coopwatch.llm.toxicity import classify_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below their language's toxicity threshold, or all documents if there are no labels."""
    classified_df = classify_toxicity(
        docs.select(*COLUMNS), load_training_labels(spark, sf_dir)
    )
    return classified_df.filter(~F.col("rejected")).select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one lowest-id row per cluster. All null and blank texts are kept."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted rows. Other rows are unchanged."""
    redacted_df = redact_secrets(
        docs.select(*COLUMNS), MarkovModel.train(generate_labelled_samples(docs))
    )
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights 1, 2, 3, 1, ... Drop null and blank texts."""
    return mix_sources(docs.select(*COLUMNS), cyclic_weights(docs)).rows.select(
        *COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack all rows, including duplicates, into 2,048-token sequences. Null text yields one end token."""
    chunks = pack_documents(
        docs, get_tokenizer_path(), end_id=END_OF_DOCUMENT_ID, capacity=2048
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage for the next to read."""
    docs = read(spark, sf_dir, "documents", *COLUMNS)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
