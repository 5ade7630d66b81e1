import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import ascii_lower, collect_by_id, documents, read, words
from tests.support import get_executed_plan, in_order, rows_of
from tillhouse.llm import language_model, maxent
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.queries import language_model_scores


def make_skip_gram_texts():
    """Generate texts in which each non-filler word predicts the word two positions later."""
    rng = random.Random(1)
    return [
        (n, " ".join(f"w{(n + k) % 9} f{rng.randrange(700)}" for k in range(30)))
        for n in range(300)
    ]


def test_base_score_matches_unigram_reference(spark, corpus_dir):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    texts = [
        (row["doc_id"], [*words(ascii_lower(row["text"])), None])
        for row in read(corpus_dir, "documents")
    ]
    counts = Counter(
        token for doc_id, tokens in texts if not is_held_out(doc_id) for token in tokens
    )
    total = counts.total()
    expected = [
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in texts
    ]
    scores = rows_of(language_model_scores(spark, corpus_dir))
    assert [row[:-1] for row in scores] == [
        (*row[:-1], pytest.approx(row[-1], 1e-10)) for row in in_order(expected)
    ]
    held_out = [row for row in scores if row[1] and row[0] >= 100]
    assert all(row[-1] < 0 for row in scores) and sum(
        row[-1] > row[-2] for row in held_out
    ) > 0.9 * len(held_out)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, make_skip_gram_texts()))


def test_skip_gram_features_learn_word_order(spark, model):
    scores = collect_by_id(
        score_documents(
            documents(
                spark, [(1, "w1 f1 w2 f2 w3 f3 w4"), (2, "w4 f1 w3 f2 w2 f3 w1")]
            ),
            model,
        )
    )
    assert (
        scores[1].base_score == pytest.approx(scores[2].base_score)
        and scores[1].score > scores[2].score + 2
    )


def test_rare_words_with_same_suffix_are_distinct_contexts(spark):
    frequent_text = " ".join(f"f{n}" for n in range(600))
    texts = [frequent_text] * 50 + ["walking f1 singing f2"] * 40
    model = train_language_model(documents(spark, list(enumerate(texts))))
    assert not {"walking", "singing"} & set(model.own_words)
    scores = collect_by_id(
        score_documents(
            documents(spark, [(1, texts[-1]), (2, "singing f1 walking f2")]), model
        )
    )
    assert (
        scores[1].base_score == pytest.approx(scores[2].base_score)
        and scores[1].score > scores[2].score + 1
    )


def test_scores_are_independent_of_partitioning_and_head_size(
    spark, spark_in_pieces, model
):
    docs = documents(spark_in_pieces, make_skip_gram_texts()).repartition(3)
    small_head_model = train_language_model(docs, head_words=1)
    assert small_head_model.tail.count() > 0 == model.tail.count()
    expected = rows_of(score_documents(documents(spark, make_skip_gram_texts()), model))
    assert rows_of(score_documents(docs, small_head_model)) == [
        pytest.approx(row, rel=1e-5) for row in expected
    ]


def train_and_measure_gradient_bytes(docs, **train_kwargs):
    """Train for one update and return the model and the number of gradient bytes sent by the tasks."""
    bytes_sent = docs.sparkSession.sparkContext.accumulator(0)
    sum_slices = language_model._sum_slices

    def measure_and_sum(batches):
        batches = list(batches)
        bytes_sent.add(sum(batch["counts"].nbytes for batch in batches))
        return sum_slices(batches)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "_sum_slices", measure_and_sum)
        return train_language_model(docs, updates=1, **train_kwargs), bytes_sent.value


def test_gradient_size_scales_with_tokens_not_partitions(spark):
    _, small_bytes = train_and_measure_gradient_bytes(
        documents(spark, make_skip_gram_texts()[:2]).repartition(1)
    )
    _, full_bytes = train_and_measure_gradient_bytes(
        documents(spark, make_skip_gram_texts()).repartition(1)
    )
    _, partitioned_bytes = train_and_measure_gradient_bytes(
        documents(spark, make_skip_gram_texts()).repartition(3)
    )
    assert 0 < 5 * small_bytes < full_bytes and partitioned_bytes == pytest.approx(
        full_bytes, rel=0.05
    )


def test_multi_task_gradients_sum_to_single_task_gradient(spark):
    docs = documents(spark, make_skip_gram_texts())
    single_task_model, single_task_bytes = train_and_measure_gradient_bytes(
        docs.repartition(1), hash_bits=4
    )
    multi_task_model, multi_task_bytes = train_and_measure_gradient_bytes(
        docs.repartition(16), hash_bits=4
    )
    assert (
        multi_task_bytes > 1.5 * single_task_bytes and single_task_model.weights.any()
    )
    assert multi_task_model.weights == pytest.approx(
        single_task_model.weights, abs=1e-4
    )


def test_hot_tail_word_is_salted_and_counted_per_occurrence(spark_in_pieces):
    hot_word = "x" * 100
    docs = documents(
        spark_in_pieces,
        [(n, f"{hot_word} w{n} " + f"{hot_word} " * n) for n in range(20)],
    )
    scored_df = score_documents(docs, train_language_model(docs, updates=1))
    assert "_salt" in get_executed_plan(scored_df)
    for n, row in collect_by_id(scored_df).items():
        counts = [210] * (n + 1) + [1, 20]
        assert row.n_known == row.n_tokens == len(counts)
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / (250 + 22 + 1)) for count in counts)
        )


def test_probabilities_sum_to_one_and_feature_counts_match_numerical_gradient():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(len(maxent.FEATURES), 8, maxent.SOFTMAX_WIDTH)).astype(
        np.float32
    )
    priors = maxent.unigram_priors(rng.uniform(1, 9, maxent.NUM_OUTCOMES))
    outcomes = np.array([[5, 700, last] for last in range(maxent.NUM_OUTCOMES)]).ravel()
    lengths = np.full(maxent.NUM_OUTCOMES, 3)
    assert (
        10 ** maxent.log10_probabilities(weights, priors, outcomes, lengths)[2::3]
    ).sum() == pytest.approx(1, 1e-5)

    counts = maxent.count_features(weights, priors, outcomes, lengths)
    direction = rng.normal(size=weights.shape).astype(np.float32) / 50
    log_prob_plus, log_prob_minus = (
        maxent.log10_probabilities(
            weights + sign * direction, priors, outcomes, lengths
        ).sum()
        for sign in (1, -1)
    )
    assert (log_prob_plus - log_prob_minus) / 2 * math.log(10) == pytest.approx(
        ((counts[0] - counts[1]) * direction).sum(), rel=1e-2
    )


def test_batch_feature_counts_equal_sum_of_per_text_counts():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(len(maxent.FEATURES), 64, maxent.SOFTMAX_WIDTH)).astype(
        np.float32
    )
    priors = maxent.unigram_priors(rng.uniform(1, 9, maxent.NUM_OUTCOMES))
    texts = rng.integers(
        maxent.NUM_OUTCOMES, size=(maxent.STEPS_PER_SUM + 1, maxent.STEP - 1)
    )
    totals = np.zeros((2, *weights.shape))
    for text in texts:
        maxent.count_features(
            weights, priors, text, np.array([len(text)]), totals=totals
        )
    batch_counts = maxent.count_features(
        weights, priors, texts.ravel(), np.full(len(texts), texts.shape[1])
    )
    assert batch_counts[0].sum() == 2 * len(maxent.FEATURES) * texts.size
    assert (batch_counts[0] == totals[0]).all() and batch_counts[1] == pytest.approx(
        totals[1], rel=1e-4
    )
