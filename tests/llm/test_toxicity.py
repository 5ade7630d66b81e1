"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import zlib

import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    read,
)
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE A COMPLETE MORON!",
    "I will find and hurt you.",
    "I am going to kill you",
    "You should die.",
    "Go kill yourself",
    "You are not clever, you idiot.",
    "They said hello. You are an idiot.",
    "I told you that you are an idiot.",
    "We said we will hurt you.",
    "I'm calling you a moron.",
    'An open " mark\nYou are an idiot.',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "I'm not going to kill you.",
    "The witness said you are an idiot.",
    "I heard the witness said you are an idiot.",
    "They claimed I said you are an idiot.",
    "I never said you are an idiot.",
    'The note read "Go away. You are an idiot."',
    "I will kill the process for you.",
    "The Idiot is a novel. You will like it.",
    "You are kind.",
]


@pytest.fixture(scope="module")
def unlabelled_scores(spark):
    scored_df = score_toxicity(
        documents(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS)), ToxicityModel()
    )
    return {row.text: row for row in scored_df.collect()}


@pytest.mark.parametrize("text", TOXIC_TEXTS + NON_TOXIC_TEXTS)
def test_score_depends_on_clause_context(unlabelled_scores, text):
    assert (unlabelled_scores[text].score >= 0.5) == (text in TOXIC_TEXTS)


def test_finds_worst_clause_at_end_of_long_text(spark):
    text = f"Some idiot. {generate_text(1, 700_000)}. I will hurt you! I will kill you"
    row = (
        score_toxicity(documents(spark, [(1, text)]), ToxicityModel())
        .drop("text")
        .first()
    )
    assert (row.matched_clauses, row.worst_clause) == (
        3,
        "i will hurt you",
    ) and row.score > 0.5


def test_unmatched_texts_get_baseline_score(spark):
    rows = score_toxicity(
        documents(spark, make_edge_case_rows()), ToxicityModel()
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert {
        (round(row.score, 3), row.matched_clauses, row.worst_clause) for row in rows
    } == {(0.029, 0, None)}


def test_learns_insults_without_overfitting_to_near_duplicates(spark):
    clean = [(n, generate_text(n)) for n in range(200)]
    toxic = [
        (n, f"{generate_text(n, 30)} grub{n % 10}x {generate_text(-n, 30)}")
        for n in range(200, 230)
    ]
    duplicates = [
        (n, f"{generate_text(5000, 200)} grubby bystander {n}") for n in range(300, 340)
    ]
    labels = [(n, int(n >= 200)) for n, _ in clean + toxic + duplicates] + [
        (None, 1),
        (0, None),
        (999, 1),
        (200, 0),
    ]
    corpus_df = documents(spark, clean + toxic + duplicates)
    model = fit_toxicity(
        corpus_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scores = collect_by_id(
        score_toxicity(
            documents(spark, [(1, "You grubface."), (2, "You bystander.")]), model
        )
    )
    assert scores[1].score > 0.5 > scores[2].score and scores[2].matched_clauses == 0


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.96), ("sf0.1", 0.99)])
def test_held_out_accuracy(spark, data_root, scale, least):
    scores = collect_by_id(toxicity_scores(spark, f"{data_root}/{scale}"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out = [
        label
        for label in read(f"{data_root}/{scale}", "labels")
        if scores[label["doc_id"]].held_out
    ]
    assert sum(
        scores[label["doc_id"]].predicted == label["toxic"] for label in held_out
    ) >= least * len(held_out)
