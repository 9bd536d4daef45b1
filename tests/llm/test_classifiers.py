"""Test the toxicity grammar and the quality classifier. The abusive sentences are synthetic test data."""

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import make_documents_df, generate_text, table
from tests.support import dicts, read_rows, values
from ticketmart.llm import queries
from ticketmart.llm.inputs import read_table
from ticketmart.llm.quality import Ftrl, fit_quality
from ticketmart.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from ticketmart.llm.training import assign_fold, sample_labelled_examples

CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 5, 0, 0.5, 0.92),
    (queries.quality_scores, "quality", 4, 2, 0.7, 0.98),
]


def collect_scores(docs, score_col):
    return [
        row[1]
        for row in values(
            docs.select("doc_id", score_col.alias("score")), "doc_id", "score"
        )
    ]


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "threshold", "accuracy"), CLASSIFIERS
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, held_out, threshold, accuracy
):
    predictions = {row["doc_id"]: row for row in dicts(query(spark, sample_dir))}
    assert len(predictions) == len(read_rows(sample_dir, "documents"))
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == held_out)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    test_set = [
        example
        for example in read_rows(sample_dir, "labels")
        if predictions[example["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[example["doc_id"]]["predicted"] == example[label]
                for example in test_set
            ]
        )
        >= accuracy
    )

    flipped_label = when(assign_fold(folds) == held_out, 1 - col(label)).otherwise(
        col(label)
    )
    read_table(spark, sample_dir, "labels").withColumn(
        label, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row["doc_id"]: row for row in dicts(query(spark, str(tmp_path)))
    } == predictions


def test_toxicity_recall_and_false_positive_rate(spark, sample_dir):
    large_dir = str(Path(sample_dir).with_name("sf0.1"))
    held_out_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    confusion_matrix = Counter(
        values(
            held_out_df.join(read_table(spark, large_dir, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_scores_clauses_in_context(spark):
    abusive = [
        "You are an idiot.",
        "You’re such a MORON",
        "I will kill you",
        "We are going to hurt all of them!",
        "I'm not angry, but you are a loser",
        "She said hello. You idiot!",
        'An open quote "\nyou idiot',
        "stupid worthless scum",
    ]
    harmless = [
        "You are not an idiot.",
        "The Idiot is a novel",
        "The witness said you are an idiot",
        "The note read “you are an idiot” in red",
        "I will never hurt you",
        "I will kill the stuck background process for you",
        "It was a stupid mistake. You did well.",
        "idiot " * 50,
    ]
    scores = collect_scores(
        make_documents_df(spark, abusive + harmless),
        ToxicityModel().assess("text")["score"],
    )
    assert [
        text for text, score in zip(abusive + harmless, scores) if score >= 0.5
    ] == abusive


def test_returns_matched_clauses_from_anywhere_in_text(spark):
    texts = [None, "", generate_text("long", 400_000) + ". Well, You Idiot! Bye"]
    result = make_documents_df(spark, texts).select(
        "doc_id", ToxicityModel().assess("text").alias("found")
    )
    assert values(result.select("doc_id", "found.*"), "doc_id", "score", "clauses") == [
        (0, 0, []),
        (1, 0, []),
        (2, pytest.approx(1 - 0.65**3), ["you idiot"]),
    ]


def test_distinct_threats_accumulate_and_duplicates_count_once(spark):
    # These threats are synthetic test data.
    texts = [
        "Kill you. Stab you. Shoot you.",
        "Kill you and stab all of you",
        "Kill you. Kill him.",
        "Kill you.\n" * 3,
    ]
    result = make_documents_df(spark, texts).select(
        "doc_id", ToxicityModel().assess("text").alias("found")
    )
    one_threat_score, two_threat_score, three_threat_score = (
        pytest.approx(1 - math.exp(-count * 0.7 * 0.3 * 3)) for count in (1, 2, 3)
    )
    assert values(result.select("doc_id", "found.*"), "doc_id", "score", "clauses") == [
        (0, three_threat_score, ["kill you", "stab you", "shoot you"]),
        (1, two_threat_score, ["kill you and stab all of you"]),
        (2, two_threat_score, ["kill you", "kill him"]),
        (3, one_threat_score, ["kill you"]),
    ]


def test_learns_insults_and_stems_without_overfitting_to_duplicates(spark):
    toxic = [f"zork{n % 4} {generate_text(n, 30)}" for n in range(120)] + [
        "zork0 with a companion"
    ] * 30
    toxic += [f"grumb{suffix} {generate_text(suffix, 30)}" for suffix in "abcdefghijkl"]
    clean = [f"{generate_text(n, 30)} jerk chicken" for n in range(200, 1500)]
    labels = [(n, None, int(n < len(toxic))) for n in range(1500)] + [
        (1, 0, 1),
        (None, 0, 1),
        (200, 0, None),
    ]
    model = fit_toxicity(
        make_documents_df(spark, toxic + clean), table(spark, "labels", labels)
    )

    assert (
        set(model.insults) - set(ToxicityModel().insults) >= {"grumb*"}
        and "companion" not in model.insults
    )
    assert {
        word for word, probability in model.insults.items() if probability >= 0.5
    } == {f"zork{n}" for n in range(4)}
    assert set(ToxicityModel().insults) - set(model.insults) == {"jerk"}
    unseen_scores = collect_scores(
        make_documents_df(spark, ["grumb", "grumbx", "grumbx and Grumbö"]),
        model.assess("text")["score"],
    )
    assert unseen_scores == pytest.approx([0, 0.45, 1 - 0.55**2])
    docs = make_documents_df(
        spark, ["Zork1", "Zork1", "not zork1", "companion", None], [1, 1, 2, None, 3]
    )
    filtered_df = drop_toxic(docs, model)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [2, 3, None],
    )


def test_quality_model_uses_word_order_and_full_text(spark):
    good, bad = "dog bites man . ", "man bites dog . "
    texts = [
        generate_text(n, 10) + " " + (bad, good)[n % 2] * 5 for n in range(4200)
    ] + [None, ""]
    labels = [(n, n % 2, None) for n in range(len(texts))] + [
        (1, 1, 0),
        (None, 1, 0),
        (2, None, 0),
    ]
    model = fit_quality(make_documents_df(spark, texts), table(spark, "labels", labels))

    scores = collect_scores(
        make_documents_df(
            spark, [good, good, bad, good * 1000 + bad * 200_000, None, ""]
        ),
        model.score("text"),
    )
    assert (
        scores[0] == scores[1] > 0.9
        and max(scores[2:4]) < 0.1
        and 0 < scores[4] == scores[5] < 1
    )


def test_ftrl_first_update_matches_paper_and_keeps_weak_features_at_zero():
    optimizer = Ftrl(alpha=2.0, beta=1.0, l1=0.1, l2=0.25, epochs=1)
    weights = optimizer.fit([(np.array([0, 1]), np.array([1.0, 0.1]), 1)], dimension=3)
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + math.sqrt(0.25)) / 2 + 0.25), 0, 0]
    )


def test_sampling_respects_max_examples(spark):
    docs = make_documents_df(spark, ["text"] * 200, [n % 50 for n in range(200)])
    labels = table(spark, "labels", [(n % 50, 1, 1) for n in range(100)])
    assert (
        sample_labelled_examples(docs, labels, "toxic", max_examples=20).count() == 20
    )


@pytest.mark.parametrize("texts", [[], ["a text", None]])
def test_falls_back_to_priors_without_labels(spark, texts):
    docs = make_documents_df(spark, texts)
    labels = table(spark, "labels", [])
    assert collect_scores(docs, fit_quality(docs, labels).score("text")) == [0.5] * len(
        texts
    )
    assert fit_toxicity(docs, labels) == ToxicityModel()
    assert drop_toxic(docs, ToxicityModel()).count() == len(texts)
