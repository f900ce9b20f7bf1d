"""Test rule-based PII spans against reference regexes and learned spans against ground truth.

All addresses, numbers, names and credentials in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from tablesync.llm import queries
from tablesync.llm.label_model import estimate_accuracies, fit_classifier
from tablesync.llm.personal_data import find_personal_data
from tablesync.sources.tables import read_table
from tests.llm.support import (
    documents,
    empty_documents,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import row_multiset


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@._-+ (😀\n",
        "a",
        "a@b.c",
        "0",
        "25",
        "256.",
        "1.2.",
        "007.",
        "+49 30",
        "1234567",
    ]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "4222222222222"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    spans_by_doc = dict(find_personal_data(documents(spark, texts)).documents.collect())
    expected = [find_validated_spans(text) for text in texts]
    assert [
        [span[:3] for span in spans_by_doc[i] if span.certain] for i in range(1500)
    ] == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(REFERENCE_RULES)


def test_weak_supervision_detects_pii_and_ignores_hard_negatives(spark):
    pii_examples = [
        ("please call", "local_phone", "(212) 555-0147"),
        ("my ssn is", "national_id", "219-09-9999"),
        ("pay to", "bank_account", "DE89 3704 0044 0532 0130 00"),
        ("then set", "credential", "password=k3j9x7q2m"),
        ("signed", "name", "Maria Exampleton"),
        ("my visa", "card", "4222222222222"),
    ]
    hard_negatives = [
        "order 123-055-0147",
        "part 000-12-3456",
        "tracking 4111111111111112",
        "version 1.2.3.400",
        "password=xxxxxxxxxx",
        "in Central Park and New York",
        "AB12 3456 7890 1234 5678",
    ]
    texts = [
        f"{prefix} {value} soon" for prefix, _, value in pii_examples
    ] + hard_negatives
    spans_by_doc = dict(
        find_personal_data(documents(spark, texts * 5)).documents.collect()
    )
    spans = [
        [(s.kind, text[s.start : s.end]) for s in spans_by_doc[i]]
        for i, text in enumerate(texts)
    ]
    assert spans == [[(kind, value)] for _, kind, value in pii_examples] + [[]] * len(
        hard_negatives
    )


def test_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(rng.random((30_000, 4)) < accuracies, true_labels, -true_labels)
    patterns_and_counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_accuracies(*patterns_and_counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_classifier_fits_soft_labels():
    features = np.array([[1.0, 0], [1, 1], [1, -1]])
    weights = np.array([-1.0, 3])
    targets = 1 / (1 + np.exp(-features @ weights))
    assert fit_classifier(features, targets, np.full(3, 1e6)) == pytest.approx(
        weights, abs=1e-3
    )


def test_handles_long_character_runs_and_many_matches(spark):
    texts = ["1" * 300_000, "1 " * 200_000, "a" * 300_000 + "@", "a@b" + ".c" * 100_000]
    texts.append("é a@b.co " * 20_000)
    spans_by_doc = dict(find_personal_data(documents(spark, texts)).documents.collect())
    assert [len(spans_by_doc[i]) for i in range(5)] == [0, 0, 0, 1, 20_000]
    assert spans_by_doc[4][-1][:3] == ("email", 179_993, 179_999)


def test_handles_edge_case_rows_and_empty_input(spark):
    spans_df = find_personal_data(edge_case_documents(spark)).documents
    assert row_multiset(spans_df) == row_multiset(
        (row[0], []) for row in edge_case_rows()
    )
    assert find_personal_data(empty_documents(spark)).documents.isEmpty()


def test_spans_match_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in find_validated_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in REFERENCE_RULES
        )
        assert set(spans) <= set(row.spans.split(","))
