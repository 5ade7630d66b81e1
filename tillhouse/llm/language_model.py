"""Train a hashed maximum-entropy language model (see ``maxent``) on Spark and score texts with it.

A text's tokens are its ASCII-lowercased words followed by one end token. The most frequent tokens each have a
dedicated outcome. All others are bucketed by suffix into shared outcomes, whose probability is divided by
add-one smoothed counts; each bucket also reserves mass for one unknown word. As context, every word is
represented both by its full spelling, however rare, and by its outcome.

Every training token is counted and contributes to the gradient. The count table grows with the corpus, so only
its head is broadcast and the tail is joined. Training is synchronous: in each update the tasks sum the gradient
over one mini-batch of documents, so the model doesn't depend on partitioning or task retries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import maxent
from tillhouse.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    split_words,
    rebatch_by_text_bytes,
)
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

# Words never contain whitespace, so the end token can't collide with one.
END = "\n"
OWN_OUTCOMES = 512
ENDINGS = maxent.NUM_OUTCOMES - OWN_OUTCOMES
# Longer words are excluded from the head to bound the broadcast size.
LONGEST_HEAD_WORD = 64
# All of a token's features are updated simultaneously, so each Newton step is damped.
LEARNING_RATE = 0.6
# The precision of the Gaussian prior on each weight.
REGULARISATION = 2.0
# Gradients are summed in slices of this many values to spread the aggregation across tasks.
SLICE_VALUES = 2048
# The serialized gradient for this many weights is about the size of one token of text.
WEIGHTS_PER_TOKEN = 2
# Vocabulary lookups have a fixed cost per batch, and larger batches contain more repeated words.
BATCH_BYTES = 8 << 20
# Log-scale frequency band: groups words whose counts are within about 10% of each other.
_BAND = "int(8 * log2(count))"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``head`` has the ``word`` and ``count`` of the most frequent tokens; ``tail`` has the rest."""

    tokens: int
    distinct_tokens: int
    head: pa.Table
    tail: DataFrame
    own_words: list[str]
    masses: np.ndarray
    weights: np.ndarray


def train_language_model(
    documents: DataFrame,
    *,
    updates: int = 4,
    hash_bits: int = 14,
    head_words: int = 250_000,
) -> LanguageModel:
    """Train the model with one epoch of gradient ascent, split into ``updates`` steps.

    Each feature type has 2^``hash_bits`` rows of weights. ``head_words`` only affects performance. Null text is
    treated as empty and duplicate rows are counted each time. Empty input gives an empty vocabulary.
    """
    texts = documents.select("doc_id", "text")
    counts = materialize(
        texts.select("text")
        .mapInArrow(_count_tokens, "word string, ending int, count long")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    masses = np.concatenate([np.zeros(OWN_OUTCOMES), np.ones(ENDINGS)])
    band_sizes = Counter()
    total_tokens = 0
    summary = counts.groupBy("ending", expr(_BAND)).agg(F.sum("count"), F.count("*"))
    for suffix_bucket, band, token_count, distinct_count in summary.collect():
        masses[OWN_OUTCOMES + suffix_bucket] += token_count + distinct_count
        band_sizes[band] += distinct_count
        total_tokens += token_count

    short_words = counts.filter(octet_length("word") <= LONGEST_HEAD_WORD)
    top_rows = short_words.orderBy(desc("count"), "word").limit(OWN_OUTCOMES).collect()
    for outcome, (_, suffix_bucket, count) in enumerate(top_rows):
        masses[outcome] = count + 1
        masses[OWN_OUTCOMES + suffix_bucket] -= count + 1

    top_words = [row.word for row in top_rows]
    weights = _fit_weights(
        texts,
        total_tokens,
        top_words,
        maxent.unigram_priors(masses),
        updates,
        hash_bits,
    )
    head, tail = _split_vocabulary(counts.drop("ending"), band_sizes, head_words)
    return LanguageModel(
        total_tokens, band_sizes.total(), head, tail, top_words, masses, weights
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the same under an
    add-one unigram model. Null or empty text is scored as just the end token. IDs may be null or duplicated, and
    other columns are ignored. Empty input gives empty output.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.head, model.own_words, model.masses, model.weights)
    )
    scored = materialize(
        documents.select(col("doc_id").cast("long"), "text")
        .mapInArrow(
            partial(_score_texts, shared=shared),
            "doc_id long, n_tokens long, in_head long, head_logs double, context_logs double, "
            "rest array<struct<word: string, uses: long>>",
        )
        .withColumn("row", monotonically_increasing_id())
    )
    # A tail word (very long, or rare in training) can still occur in every text. The lookup salts such skewed keys.
    tail_scores = (
        lookup(
            scored.select("row", inline("rest")),
            model.tail.hint("shuffle_hash"),
            ["word"],
            spread_by="row",
        )
        .groupBy("row")
        .agg(
            F.sum("uses").alias("in_tail"),
            F.sum(col("uses") * log10(col("count") + 1)).alias("tail_logs"),
        )
    )
    log_count_sum = col("head_logs") + zeroifnull("tail_logs")
    return scored.join(tail_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("in_head") + zeroifnull("in_tail")).alias("n_known"),
        (
            log_count_sum
            - col("n_tokens") * np.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_count_sum + col("context_logs")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    return split_words(pc.ascii_lower(texts)).ended_by(END)


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into one of ``ENDINGS`` buckets."""
    suffixes = pc.binary_slice(pc.ascii_lpad(words, 2).cast(pa.binary()), -2).cast(
        pa.binary(2)
    )
    values = np.frombuffer(
        suffixes.buffers()[1], "<u2", len(suffixes), 2 * suffixes.offset
    )
    return ((values.astype(np.uint32) * np.uint32(0x9E3779B1) >> 16) % ENDINGS).astype(
        np.int32
    )


def _encode_outcomes(tokens: EncodedWords, top_words: list[str]) -> np.ndarray:
    ranks = (
        pc.index_in(tokens.vocabulary, pa.array(top_words, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    return np.where(
        ranks >= 0, ranks, OWN_OUTCOMES + _suffix_buckets(tokens.vocabulary)
    ).astype(np.int64)[tokens.indices]


def _hash_words(tokens: EncodedWords) -> np.ndarray:
    word_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[tokens.indices]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, 2 * BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.indices)
        result = pa.record_batch(
            {
                "word": tokens.vocabulary,
                "ending": _suffix_buckets(tokens.vocabulary),
                "count": counts,
            }
        )
        yield result.filter(counts > 0)


def _split_vocabulary(
    counts: DataFrame, band_sizes: Counter[int], size: int
) -> tuple[pa.Table, DataFrame]:
    """Split the vocabulary into a head of the top frequency bands that fit in ``size`` words, and a tail.

    Using bands avoids a sort with a limit, which would send ``size`` rows from every task.
    """
    running_totals = zip(
        sorted(band_sizes, reverse=True),
        accumulate(band_sizes[band] for band in sorted(band_sizes, reverse=True)),
    )
    cutoff_band = next(
        (band for band, num_words in running_totals if num_words > size), -1
    )
    in_head = (expr(_BAND) > cutoff_band) & (octet_length("word") <= LONGEST_HEAD_WORD)
    return counts.filter(in_head).toArrow().combine_chunks(), counts.filter(~in_head)


def _fit_weights(
    texts: DataFrame,
    total_tokens: int,
    top_words: list[str],
    priors: np.ndarray,
    updates: int,
    hash_bits: int,
) -> np.ndarray:
    """Fit weights by online Newton ascent, accumulating diagonal curvature so later steps refine earlier ones."""
    sc = texts.sparkSession.sparkContext
    weights = np.zeros(
        (len(maxent.FEATURES), 2**hash_bits, maxent.SOFTMAX_WIDTH), np.float32
    )
    curvature = np.full_like(weights, REGULARISATION)
    # A task's gradient quickly grows to the size of the model, so coalesce several input splits per task and only
    # add cores when there is enough text to justify shuffling the extra gradients.
    num_cores = min(
        sc.defaultParallelism,
        1 + WEIGHTS_PER_TOKEN * total_tokens // (updates * weights.size),
    )
    num_tasks = max(num_cores, texts.rdd.getNumPartitions() // (2 * updates))
    for update in range(updates):
        shared = sc.broadcast((top_words, priors, weights))
        slices = (
            texts.filter(pmod(xxhash64("doc_id", "text"), lit(updates)) == update)
            .select("text")
            .coalesce(num_tasks)
            .mapInArrow(
                partial(_count_features, shared=shared), "start long, counts binary"
            )
            .repartition("start")
            .mapInArrow(_sum_slices, "start long, counts binary")
        )
        _apply_newton_step(weights, curvature, slices)
        shared.unpersist()
    return weights


def _apply_newton_step(
    weights: np.ndarray, curvature: np.ndarray, slices: DataFrame
) -> None:
    """Update both arrays in place, slice by slice, to keep only one copy of the gradient in memory."""
    for start, counts in slices.collect():
        observed, expected = _deserialize_slice(counts)
        weight, precision = (
            values.reshape(-1)[start : start + len(observed)]
            for values in (weights, curvature)
        )
        precision += (observed + expected) / 2
        weight += LEARNING_RATE * (observed - expected) / precision


def _count_features(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    top_words, priors, weights = shared.value
    totals = np.zeros((2, *weights.shape))
    for batch in rebatch_by_text_bytes(batches):
        tokens = _tokenize(batch["text"])
        outcomes = _encode_outcomes(tokens, top_words)
        maxent.count_features(
            weights, priors, outcomes, tokens.counts, _hash_words(tokens), totals
        )
    if totals.any():
        flat = totals.reshape(2, -1)
        starts = range(0, weights.size, SLICE_VALUES)
        yield _serialize_slices(
            {start: flat[:, start : start + SLICE_VALUES] for start in starts}
        )


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
            sums[start] = sums.get(start, 0) + _deserialize_slice(
                counts.as_py()
            ).astype(np.float64)
    if sums:
        yield _serialize_slices(sums)


def _serialize_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize the non-zero slices as float32 with lossless zstd compression."""
    starts = [start for start, values in slices.items() if values.any()]
    compressed = [
        pa.compress(slices[start].astype(np.float32).tobytes(), "zstd", asbytes=True)
        for start in starts
    ]
    return pa.record_batch({"start": starts, "counts": compressed})


def _deserialize_slice(compressed: bytes) -> np.ndarray:
    """Decompress one slice into its observed and expected counts."""
    return np.frombuffer(
        pa.input_stream(pa.py_buffer(compressed), "zstd").read(), np.float32
    ).reshape(2, -1)


def _score_texts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores. Tokens outside the head are emitted in ``rest`` so their counts can be joined later."""
    head, top_words, masses, weights = shared.value
    priors = maxent.unigram_priors(masses)
    log_masses = np.log10(np.maximum(masses, 1))
    log_counts = np.append(np.log10(head["count"].to_numpy() + 1), 0.0)
    for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        head_indices = (
            pc.index_in(tokens.vocabulary, head["word"])
            .fill_null(-1)
            .to_numpy()[tokens.indices]
        )
        outcomes = _encode_outcomes(tokens, top_words)
        starts = lengths_to_offsets(tokens.counts)[:-1]
        outcome_log_probs = maxent.log10_probabilities(
            weights, priors, outcomes, tokens.counts, _hash_words(tokens)
        )
        context_scores = outcome_log_probs - log_masses[outcomes]
        head_token_counts = np.add.reduceat(head_indices >= 0, starts, dtype=np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                "in_head": head_token_counts,
                "head_logs": np.add.reduceat(log_counts[head_indices], starts),
                "context_logs": np.add.reduceat(context_scores, starts),
                "rest": _count_words_per_text(tokens, head_indices < 0),
            }
        )


def _count_words_per_text(tokens: EncodedWords, mask: np.ndarray) -> pa.ListArray:
    """Count the tokens selected by ``mask``, returning a list of (``word``, ``uses``) structs per text."""
    vocab_size = len(tokens.vocabulary)
    pair_keys, counts = np.unique(
        tokens.text_numbers[mask] * vocab_size + tokens.indices[mask],
        return_counts=True,
    )
    text_ids, word_ids = np.divmod(pair_keys, vocab_size)
    word_counts = pa.StructArray.from_arrays(
        [tokens.vocabulary.take(word_ids), counts], ["word", "uses"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(tokens.counts) + 1)).astype(np.int32),
        word_counts,
    )
