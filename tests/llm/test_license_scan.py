import random
import re
from collections import Counter

import pytest

from coopwatch.llm.license_scan import scan_licenses
from coopwatch.llm.license_templates import LICENSE_NAMES, NOTICES, LicenseTemplate
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(0)
    parts = [
        "MIT",
        "license",
        "License",
        "apache",
        "general",
        "public",
        "licenses",
        "é",
        "\xa0",
        "9",
    ]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice([" ", "-", "_\n", ""]) for _ in range(60)
        )
        for _ in range(80)
    ]
    texts += [
        "ends with mit",
        "license starts",
        f"{random_text(rng, 60_000)} MIT license",
        "mit license " * 3_000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        *make_edge_case_documents(),
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        matches = [
            (start, template.label)
            for template, phrase in (
                (template, tokenize_words(template.text)) for template in LICENSE_NAMES
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        expected[doc_id, len(words), tuple(sorted(matches))] += 1
    result = scan_licenses(
        with_clashing_columns(make_documents_df(spark, rows), "matches", "gram"),
        LICENSE_NAMES,
    ).collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((match.start, match.label) for match in row.matches),
        )
        for row in result
    )


def test_notice_matching_tolerates_insertions_and_deletions(spark):
    rng = random.Random(1)
    notices = {template.label: template.text for template in NOTICES}
    edited_mit = (
        notices["mit"]
        .replace("hereby ", "")
        .replace("any person", "any living person")
        .replace("files", "pages")
    )
    texts = [
        f"{random_text(rng, 10)} {edited_mit} {random_text(rng, 10)}",
        f"{notices['bsd']}\n{notices['bsd'].upper()}",
        notices["lgpl"],
        notices["mit"][:90],
        f" {random_text(rng, 30)} ".join(notices["mit"].split(",")),
    ]
    result = (
        scan_licenses(make_documents_df(spark, list(enumerate(texts))), NOTICES)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [
            (match.label, match.start, match.end, match.similarity)
            for match in row.matches
        ]
        for row in result
    ] == [
        [("mit", 10, 39, pytest.approx(26 / 29))],
        [("bsd", 0, 21, 1.0), ("bsd", 21, 42, 1.0)],
        [("lgpl", 0, 30, 1.0)],
        [],
        [],
    ]


def test_accepts_empty_table_and_rejects_empty_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("none", "...")])
