"""End-to-end tests for the corpus queries and pipeline. The insults and secrets in the test corpus are synthetic."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from coopwatch.llm import queries, queries_sql
from coopwatch.llm.frames import store
from tests.llm.corpus import (
    to_multiset,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def write_tables(output_dir, rows, labels=()) -> str:
    """Write (doc_id, text, source) rows and (doc_id, toxic) labels as Parquet tables and return their directory."""
    documents = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, pa.schema({"doc_id": "int64", "toxic": "int32"})),
    }
    for name, (table_rows, schema) in tables.items():
        records = [dict(zip(schema.names, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.substring_dedup, queries_sql.WORDS_OUTSIDE_REPEATS),
        (queries.jaccard_join, queries_sql.JACCARD_GROUPS),
    ],
    ids=["substring_dedup", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))


def test_license_and_secret_scan_summaries(spark, tmp_path):
    text = f"é MIT-license, CC BY-NC; Apache License. Token: {'a' * 32} AKIA{'A' * 12}"
    input_dir = write_tables(tmp_path, [(1, text, "web"), (None, None, None)])
    expected_licenses = [
        (1, 11, 2, 1, 6, "apache,mit", "apache,cc-by-nc,mit", 1.0),
        (None, 0, 0, None, None, "", "", 0.0),
    ]
    assert_same_rows(queries.license_scan(spark, input_dir), expected_licenses)
    spans = "assign:41:80,hex:48:80,access:81:97"
    expected_secrets = [
        (1, 1, 1, 1, sha256(spans.encode()).hexdigest(), spans),
        (None, 0, 0, 0, sha256().hexdigest(), ""),
    ]
    assert_same_rows(queries.secret_scan(spark, input_dir), expected_secrets)


def test_source_mix_reports_every_input_row(spark, tmp_path):
    rows = [
        (1, "a b c", "x"),
        (1, "a b c", "x"),
        (None, "d e f", "y"),
        (2, None, "y"),
        (3, "", None),
    ]
    # The nine-word budget gives "x" a target of three and "y" six, so only one of the duplicate "x" rows is sampled.
    expected = [(1, 3, 6, 3.0, 3, "x"), (1, 3, 6, 3.0, 0, "x")]
    expected += [
        (None, 3, 3, 6.0, 6, "y"),
        (2, 0, 3, 6.0, 0, "y"),
        (3, 0, 0, 0.0, 0, None),
    ]
    assert_same_rows(queries.source_mix(spark, write_tables(tmp_path, rows)), expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, vocabulary):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 40)} {'nitwit' if i % 5 == 0 else ''} {random_text(rng, 40)}"
        for i in range(200)
    ]
    texts += [
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        "my password = hunter2hunter2 here",
    ]
    rows = [
        (*row, rng.choice(["web", "books", None]))
        for row in [*enumerate(texts), *make_edge_case_documents()]
    ]
    input_dir = write_tables(
        tmp_path, rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    )

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = store(
            stage(spark, with_clashing_columns(docs, "score", "lot"), input_dir), name
        )
        assert (
            name == "packing"
            or docs.dtypes
            == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        )
    id_counts = {
        name: Counter(row.doc_id for row in output_df.collect())
        for name, output_df in outputs.items()
    }
    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == Counter(
        range(0, 200, 5)
    )
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [200, 201, 9005, 9007, None]
    )
    redacted = to_multiset(outputs["secrets"], "text", "n_chars") - to_multiset(
        outputs["near_duplicates"], "text", "n_chars"
    )
    assert redacted == {("my password = <redacted> here", 29): 1}
    assert (
        set(id_counts["mixing"]) < set(id_counts["secrets"])
        and max(id_counts["mixing"].values()) > 1
    )

    tokenizer = Tokenizer.from_file(vocabulary)
    n_tokens = sum(
        len(tokenizer.encode(row.text).ids) + 1 for row in outputs["mixing"].collect()
    )
    assert (
        sum(len(row.token_ids) for row in outputs["packing"].collect()) == 4 * n_tokens
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path, vocabulary):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
