"""Test held-out classifier accuracy and per-language thresholds. The toxic terms are synthetic."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from tablesync.llm import queries, toxicity
from tablesync.llm.text_cnn import Classifier, NetworkConfig, train
from tablesync.llm.toxicity import SamplingConfig, detect_toxicity
from tablesync.sources.tables import read_table
from tests.llm.support import (
    SCHEMA,
    make_labels,
    empty_documents,
    edge_case_documents,
    edge_case_rows,
    random_words,
)
from tests.support import row_multiset, table


def random_text_with_phrase(rng, phrase, length=30, vocab_size=300):
    words = random_words(rng, length, vocab_size)
    words.insert(rng.randrange(length), phrase)
    return " ".join(words)


def test_convolution_filters_learn_word_order():
    rng = random.Random(0)
    config = NetworkConfig(epochs=12)
    labels = np.arange(1600) % 2
    texts = [
        random_text_with_phrase(rng, "blue moon" if label else "moon blue", 8, 20)
        for label in labels
    ]
    classifier = Classifier(config, train(texts[:1400], labels[:1400], config))
    assert (
        (classifier.scores(pa.array(texts[1400:])) > 0.5) == labels[1400:]
    ).mean() > 0.95


def test_detects_unseen_word_variant_at_end_of_long_text():
    rng, labels = random.Random(1), np.arange(400) % 2
    texts = [
        random_text_with_phrase(rng, f"grobnak{rng.randrange(9)}" * label)
        for label in labels
    ]
    classifier = Classifier(NetworkConfig(), train(texts, labels, NetworkConfig()))
    long_text = " ".join(random_words(rng, 100_000, 300))
    clean_score, toxic_score, empty_score = classifier.scores(
        pa.array([long_text, f"{long_text} Grobnakish!", ""])
    )
    assert max(clean_score, empty_score) < 0.3 < 0.7 < toxic_score


def test_thresholds_are_per_language_and_scores_are_language_independent(spark):
    rng, rows, labels = random.Random(2), [], []
    for i in range(4000):
        lang = "polite" if i % 4 == 0 else "blunt"
        word = rng.choice(["", "", "drat", "grobnak"])
        rows.append((i, random_text_with_phrase(rng, word), lang, "web"))
        labels.append(
            (i, 1, int(word == "grobnak" or (word, lang) == ("drat", "polite")))
        )
    docs = table(spark, SCHEMA, [*rows, (4000, rows[0][1], None, "books")])
    predictions = detect_toxicity(
        docs, make_labels(spark, labels[:3000]), sample=SamplingConfig(texts=600)
    )
    predictions = sorted(predictions.collect())
    assert (
        np.mean([predictions[i].flagged == toxic for i, _, toxic in labels[3000:]])
        > 0.95
    )
    assert (
        predictions[0].threshold < predictions[1].threshold
        and predictions[4000].threshold == 0.7
    )
    assert predictions[4000].score == predictions[0].score


def test_all_labels_are_split_into_disjoint_training_and_calibration_sets(spark):
    rng = random.Random(3)
    rows = [
        (i, random_text_with_phrase(rng, "grobnak" * (i % 2)), "en", "web")
        for i in range(400)
    ]
    labels_df = make_labels(spark, [(i, 1, i % 2) for i in range(400)])
    with (
        patch.object(toxicity, "train", wraps=train) as train_spy,
        patch.object(
            toxicity, "_thresholds", wraps=toxicity._thresholds
        ) as thresholds_spy,
    ):
        detect_toxicity(
            table(spark, SCHEMA, rows), labels_df, sample=SamplingConfig(texts=50)
        )
    train_texts = set(train_spy.call_args.args[0])
    calibration_ids = sorted(
        row.doc_id for row in thresholds_spy.call_args.args[0].collect()
    )
    assert (len(train_texts), len(calibration_ids)) == (100, 300)
    assert calibration_ids == [i for i, text, *_ in rows if text not in train_texts]


def test_recall_and_specificity_on_held_out_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = row_multiset(labelled_df.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_handles_edge_case_rows(spark):
    labels = [
        (1, 1, 0),
        (2, 1, 1),
        (4, 1, 0),
        (4, 1, 1),
        (5, 1, 0),
        (6, 1, None),
        (None, 1, 1),
    ]
    predictions = detect_toxicity(
        edge_case_documents(spark), make_labels(spark, labels)
    ).collect()
    assert row_multiset(row[:2] for row in predictions) == row_multiset(
        (i, lang) for i, _, lang, _ in edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert len({row.score for row in predictions if row.doc_id in (1, 2, 3)}) == 1


def test_handles_empty_labels_or_documents(spark):
    assert (
        detect_toxicity(edge_case_documents(spark), make_labels(spark, []))
        .where("score > 0")
        .isEmpty()
    )
    assert detect_toxicity(
        empty_documents(spark), make_labels(spark, [(1, 1, 1)])
    ).isEmpty()
