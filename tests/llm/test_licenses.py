"""Test the license scan against a brute-force comparison of every passage with every template."""

import random
from collections import Counter

import pytest

from lotledger.llm import jobs
from lotledger.llm.license_templates import MIT, build_standard_templates
from lotledger.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def dice(left_words, right_words):
    left_bigrams, right_bigrams = (
        Counter(zip(words, words[1:])) for words in (left_words, right_words)
    )
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


def test_length_filter_has_no_false_negatives(spark):
    rng = random.Random(6)
    template = "a b a b c d a e"
    texts = [" ".join(rng.choices("aabbcde", k=rng.randint(0, 25))) for _ in range(400)]
    rows = scan_licenses(
        documents(spark, texts), [("made up", template)], 0.6
    ).collect()
    for row in rows:
        words = row.text.split()
        passages = [
            words[start:end]
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
        ]
        assert bool(row.license_matches) == any(
            dice(passage, template.split()) >= 0.6 for passage in passages
        )
        for match in row.license_matches:
            assert match.score == pytest.approx(
                dice(row.text[match.start : match.end].split(), template.split())
            )
    assert 40 < sum(row.license is not None for row in rows) < 360


def test_distinguishes_similar_license_templates(spark):
    templates = build_standard_templates()
    rows = scan_licenses(
        documents(
            spark, [f"Foo bar.\n{license_text}\nBaz." for _, license_text in templates]
        )
    ).collect()
    assert [(row.license, row.license_score) for row in rows] == [
        (name, 1.0) for name, _ in templates
    ]


def test_detects_reworded_license_in_comment_at_end_of_long_text(spark):
    reworded = (
        MIT.replace("sublicense", "sublicence")
        .replace('"AS IS"', "“AS IS”")
        .replace("free of charge", "gratis")
    )
    comment = "".join(f" * {line}\r\n" for line in reworded.splitlines())
    text = f"© Émile — All Rights Reserved\n{generate_text(random.Random(1), 200_000)}\n/*\n{comment} */"
    [row] = scan_licenses(documents(spark, [text])).collect()
    body_match, notice_match = row.license_matches
    assert row.license == body_match.license == "MIT" and 0.95 < row.license_score < 1
    assert text[body_match.start : body_match.end] == comment.strip(" *.\r\n")
    assert text[notice_match.start : notice_match.end] == "All Rights Reserved"


def test_edge_case_rows_and_near_misses_do_not_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "All rights",
        "reserved",
        "Released under the Foo License.",
        "the MIT campus",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)).selectExpr("*", "1 AS license")
    )
    rows = (
        scan_licenses(docs_df)
        .select("license", "license_score", "license_matches", "score")
        .collect()
    )
    assert rows == [(None, 0, [], "extra")] * 12
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_detects_notices_without_false_positives(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    rows = jobs.document_licenses(spark, data_dir).collect()
    assert len(rows) == len(texts) and {row.license for row in rows} >= set(
        LICENSE_NOTICES.values()
    )
    for row in rows:
        text, detected_licenses = texts[row.doc_id], {
            match.license for match in row.license_matches
        }
        assert detected_licenses >= {
            name for notice, name in LICENSE_NOTICES.items() if notice in text
        }
        assert (
            not detected_licenses
            or "under" in text.lower()
            or "reserved" in text.lower()
        )
