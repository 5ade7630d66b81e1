"""Toxicity scoring with a weighted finite-state clause grammar (see ``grammar``).

Training learns two things from the labels: a weighted lexicon of insulting words and stems, and a calibration
that maps a text's clause weights to a probability. Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    EncodedWords,
    release_memory,
    split_words,
    rebatch_by_text_bytes,
    slice_by_text_bytes,
)
from tillhouse.llm.expressions import bind, text_or_empty, extract_words
from tillhouse.llm.grammar import (
    LINE_END,
    SYMBOLS,
    WORD_CLASSES,
    CompiledGrammar,
    compile_grammar,
)
from tillhouse.llm.rows import alias_passthrough_columns
from tillhouse.runtime import materialize, temporary_folder

STEM_LENGTHS = range(3, 9)
# A lexicon entry is either a stem or a whole word followed by this marker.
WHOLE_WORD_MARKER = " "
MAX_WORD_LENGTH = 40
# Minimum entry weight, evaluated at the lower confidence bound of its toxic rate, and the z-score of that bound.
MIN_WEIGHT, STANDARD_ERRORS = 0.35, 2.0
# Training texts are treated as duplicates if their bottom-k sketches of word shingles share a hash.
SKETCH_SIZE, SKETCH_WORDS = 4, 12
# Calibration coefficients used without labels: intercept, total clause weight, and clause weight per word.
PRIOR_COEFFICIENTS = (-3.5, 2.0, 2.0)
PRIOR_PRECISION = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon and calibration coefficients. The default uses only the grammar's built-in words."""

    lexicon: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    max_entries: int = 50_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` of the ``labels`` (``doc_id``, ``toxic``), sampled by hash.

    Labels with a null field or no matching document are ignored, and ids with conflicting labels count as toxic.
    Training texts are deduplicated. The lexicon keeps up to ``max_entries`` of the highest-confidence insults.
    Returns the default model if there are no usable labels.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    with temporary_folder(documents.sparkSession, "toxicity") as temp_dir:
        sample = materialize(
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max(text_or_empty()).alias("text"))
            .withColumn("sketch", bind(extract_words(col("text")), _compute_sketch)),
            temp_dir,
        )
        examples = sample.join(broadcast(_find_duplicate_ids(sample)), "doc_id", "anti")
        lexicon = _learn_lexicon(examples, max_entries)
        matched = examples.select(
            "toxic", _match_clauses(examples, lexicon).alias("match")
        )
        training_data = np.array(
            matched.select("toxic", *_features()).collect()
        ).reshape(-1, 1 + len(PRIOR_COEFFICIENTS))
    return ToxicityModel(lexicon, _calibrate(training_data[:, 1:], training_data[:, 0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``matched_clauses`` and the lowercased ``worst_clause`` to every row.

    The score depends only on the text, which is never truncated. Null and empty texts match nothing and get the
    lowest score. Ties for ``worst_clause`` go to the first clause. Existing columns with these names are replaced.
    """
    aliased, restored = alias_passthrough_columns(
        documents, ["score", "matched_clauses", "worst_clause"]
    )
    log_odds = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, _features())
    )
    return documents.select(
        *aliased, _match_clauses(documents, model.lexicon).alias("match")
    ).select(
        *restored,
        (1 / (1 + exp(-log_odds))).alias("score"),
        col("match.clauses").alias("matched_clauses"),
        col("match.worst").alias("worst_clause"),
    )


def _compute_sketch(words: Column) -> Column:
    starts = sequence(lit(1), greatest(size(words) - SKETCH_WORDS + 1, lit(1)))
    shingle_hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, SKETCH_WORDS))
    )
    return F.slice(sort_array(shingle_hashes), 1, SKETCH_SIZE)


def _find_duplicate_ids(sample: DataFrame) -> DataFrame:
    """Return the ids of texts that duplicate an earlier one.

    Duplicates of a toxic text would cause all of its rare words to be learned as insults.
    """
    shingle_hashes = sample.select("doc_id", explode("sketch").alias("run"))
    shingle_stats = shingle_hashes.groupBy("run").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("holders")
    )
    return (
        shingle_hashes.join(broadcast(shingle_stats.filter("holders > 1")), "run")
        .filter("doc_id > first_id")
        .select("doc_id")
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words and single punctuation marks, ending every line and text with ``LINE_END``."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "’", "'"), "\n", LINE_END
    )
    words = split_words(
        pc.replace_substring_regex(normalized, r"[^\pL\pM\pN' ]", r" \0 ")
    ).ended_by(LINE_END)
    return EncodedWords(
        pc.utf8_trim(words.vocabulary, "'"), words.indices, words.counts
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        tokens = _tokenize(batch["text"])
        vocab_size = len(tokens.vocabulary)
        doc_word_keys = np.sort(tokens.text_numbers * vocab_size + tokens.indices)
        doc_indices, word_indices = np.divmod(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0], vocab_size
        )
        toxic_counts = np.bincount(
            word_indices[batch["toxic"].to_numpy()[doc_indices] == 1],
            minlength=vocab_size,
        )
        yield pa.record_batch(
            {
                "word": tokens.vocabulary,
                "toxic": toxic_counts,
                "n": np.bincount(word_indices, minlength=vocab_size),
            }
        )


def _learn_lexicon(examples: DataFrame, max_entries: int) -> dict[str, float]:
    """Weight words and stems by how far the Wilson lower bound of their toxic rate exceeds the base rate."""
    word = col("word")
    entries = array(
        # The empty stem matches every word, so it accumulates the totals.
        lit(""),
        when(F.length(word) <= MAX_WORD_LENGTH, concat(word, lit(WHOLE_WORD_MARKER))),
        *(
            when(F.length(word) >= length, word.substr(1, length))
            for length in STEM_LENGTHS
        ),
    )
    is_total = col("entry") == ""
    rate_lower_bound = _wilson_lower_bound(col("toxic"), col("n"))
    candidates = (
        examples.select("text", "toxic")
        .mapInArrow(_count_document_frequencies, "word string, toxic long, n long")
        .filter(word.rlike(r"\p{L}"))
        .select(explode(entries).alias("entry"), "toxic", "n")
        .filter("entry IS NOT NULL")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .filter(is_total | (rate_lower_bound >= MIN_WEIGHT))
        .orderBy(~is_total, rate_lower_bound.desc(), "entry")
        .limit(max_entries + 1)
    )
    counts = {entry: (n_toxic, n) for entry, n_toxic, n in candidates.collect()}
    total_toxic, total_count = counts.pop("", (0, 0))
    base_rate = total_toxic / (total_count + 1)

    def compute_weight(n_toxic: int, n: int) -> float:
        return (
            (_wilson_lower_bound(n_toxic, n) - base_rate) / (1 - base_rate)
            if n
            else 0.0
        )

    # A stem must still qualify without its strongest extension; otherwise "moron" alone would make "mor" an insult.
    top_extension_counts = dict.fromkeys(counts, (0, 0))
    for entry, entry_counts in counts.items():
        if (stem := entry[:-1][: STEM_LENGTHS[-1]]) in counts:
            top_extension_counts[stem] = max(top_extension_counts[stem], entry_counts)
    return {
        entry: compute_weight(n_toxic, n)
        for entry, (n_toxic, n) in counts.items()
        if compute_weight(
            n_toxic - top_extension_counts[entry][0], n - top_extension_counts[entry][1]
        )
        >= MIN_WEIGHT
        and compute_weight(n_toxic, n) > 0
    }


def _wilson_lower_bound(n_toxic: Column | int, n: Column | int) -> Column | float:
    """Return the lower bound of the Wilson score interval."""
    z = STANDARD_ERRORS
    return (
        n_toxic + z * z / 2 - z * (n_toxic * (1 - n_toxic / n) + z * z / 4) ** 0.5
    ) / (n + z * z)


def _lookup_words(words: pa.Array, table: Mapping[str, float]) -> np.ndarray:
    """Look up each word in ``table``, defaulting to 0."""
    indices = pc.index_in(words, pa.array(list(table), words.type)).fill_null(
        len(table)
    )
    return np.array([*table.values(), 0])[indices.to_numpy()]


def _classify_words(
    words: pa.Array, lexicon: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the grammar symbol and weight of each word."""
    whole_words = {
        entry[:-1]: weight
        for entry, weight in lexicon.items()
        if entry.endswith(WHOLE_WORD_MARKER)
    }
    learned_weights = _lookup_words(words, whole_words)
    for length in STEM_LENGTHS:
        stems = {
            entry: weight for entry, weight in lexicon.items() if len(entry) == length
        }
        learned_weights = np.maximum(
            learned_weights,
            _lookup_words(pc.utf8_slice_codeunits(words, 0, length), stems),
        )
    word_to_symbol = {
        word: SYMBOLS.index(name)
        for name, class_words in WORD_CLASSES.items()
        for word in class_words.split()
    }
    symbols = _lookup_words(words, word_to_symbol)
    is_learned = (symbols == SYMBOLS.index("word")) & (learned_weights > 0)
    return np.where(is_learned, SYMBOLS.index("insult"), symbols), np.where(
        is_learned, learned_weights, 1.0
    )


def _score_clauses(
    texts: pa.Array, grammar: CompiledGrammar, lexicon: Mapping[str, float]
) -> pa.StructArray:
    tokens = _tokenize(texts)
    symbols, word_weights = _classify_words(tokens.vocabulary, lexicon)
    arcs = grammar.arcs(symbols[tokens.indices])
    attack_positions = np.flatnonzero(grammar.attacks[arcs])
    clause_ends = np.flatnonzero(grammar.closes[arcs])
    attack_weights = (
        grammar.weights[arcs[attack_positions]]
        * word_weights[tokens.indices[attack_positions]]
    )
    clause_weights = (
        np.bincount(
            np.searchsorted(clause_ends, attack_positions),
            attack_weights,
            len(clause_ends),
        )
        * grammar.weights[arcs[clause_ends]]
    )

    doc_indices = tokens.text_numbers[clause_ends]
    matched = np.flatnonzero(clause_weights)
    clause_starts = np.append(0, clause_ends + 1)
    worst_clauses: list[str | None] = [None] * len(texts)
    for clause in matched[np.argsort(-clause_weights[matched], kind="stable")]:
        if worst_clauses[doc_indices[clause]] is None:
            words = tokens.vocabulary.take(
                tokens.indices[clause_starts[clause] : clause_ends[clause]]
            )
            worst_clauses[doc_indices[clause]] = " ".join(words.to_pylist())
    total_weights = np.bincount(doc_indices, clause_weights)
    match_counts = np.bincount(doc_indices[matched], minlength=len(texts))
    return pa.StructArray.from_arrays(
        [
            total_weights,
            tokens.counts,
            match_counts,
            pa.array(worst_clauses, pa.string()),
        ],
        ["weight", "tokens", "clauses", "worst"],
    )


def _match_clauses(documents: DataFrame, lexicon: Mapping[str, float]) -> Column:
    grammar = compile_grammar()
    lexicon_broadcast = documents.sparkSession.sparkContext.broadcast(dict(lexicon))

    @arrow_udf("weight double, tokens long, clauses long, worst string")
    def match(texts: pa.Array) -> pa.Array:
        chunks = [
            _score_clauses(texts[span], grammar, lexicon_broadcast.value)
            for span in slice_by_text_bytes(texts)
        ]
        release_memory()
        return pa.concat_arrays(chunks)

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when filtering on the score.
    return match.asNondeterministic()("text")


def _features() -> list[Column]:
    weight = col("match.weight")
    return [lit(1.0), log1p(weight), log1p(100 * weight / (col("match.tokens") + 50))]


def _calibrate(
    features: np.ndarray, labels: np.ndarray, num_iterations: int = 200
) -> tuple[float, ...]:
    """Fit a logistic regression regularized toward the prior coefficients, using Newton steps of bounded length."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(num_iterations):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (labels - predicted) - PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + PRIOR_PRECISION * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, 2 * np.linalg.norm(step))
    return tuple(np.round(coefficients, 6).tolist())
