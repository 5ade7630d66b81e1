"""Documents as pieces of token ids, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    lengths_to_offsets,
    release_memory,
    slice_by_size,
    split_words,
    rebatch_by_text_bytes,
    slice_by_text_bytes,
)
from tillhouse.llm.expressions import text_or_empty

ID_TYPE = np.dtype("<u4")
# The library keeps some hundred bytes per token, so it gets this much text per call.
MAX_ENCODE_BYTES = 256 << 10
# Within this much text each distinct word is tokenized once.
VOCABULARY_BYTES = 40 << 20
WORDS_PER_OUTPUT_BATCH = 1 << 19
JOINED_BYTES = 4096
# Latin and Russian letters, on which all versions of Unicode agree, but for İ, whose lower case ends in a mark.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-įı-ɏА-я]"
_TRAILING_PUNCTUATION_PATTERN = '[.,;:!?")#$%&*]'
_PROBE_TEXT = "It's  a\tBée,\n~ 12 's é ́x ΣΑΣ .. !\r\n"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Cut each document's token ids, followed by ``end_id``, into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian 32-bit). Only the last
    piece is shorter. ``by_word`` is several times faster and gives the same ids for a tokenizer that splits at
    white space and punctuation and marks word ends; another is refused. The file is read once and broadcast.

    A null or empty text is just ``end_id``. Every row is a document of its own, also with a null or repeated id.
    Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word and not _tokenizes_by_word(tokenizer):
        raise ValueError(f"{tokenizer_file} doesn't tokenize each word on its own")
    shortcut = None
    if by_word:
        lean = _simplify_for_letters(tokenizer)
        shortcut = (lean.normalizer, lean.pre_tokenizer, _end_of_word_mask(tokenizer))
    shared = documents.sparkSession.sparkContext.broadcast(
        (tokenizer.to_str(), shortcut)
    )
    return documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_tokenize_batches, shared=shared, end_id=end_id, max_tokens=max_tokens),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenizes_by_word(tokenizer: Tokenizer) -> bool:
    whole = _encode(tokenizer, [_PROBE_TEXT])
    by_word = _encode(tokenizer, _PROBE_TEXT.replace(",", " ,").split())
    return bool(
        getattr(tokenizer.model, "end_of_word_suffix", None)
    ) and np.array_equal(whole[0], by_word[0])


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """For each id, whether its token ends a word."""
    ids = tokenizer.get_vocab()
    suffix = tokenizer.model.end_of_word_suffix
    ends = np.zeros(max(ids.values()) + 1, bool)
    ends[[number for token, number in ids.items() if token.endswith(suffix)]] = True
    return ends


def _simplify_for_letters(tokenizer: Tokenizer) -> Tokenizer:
    """The tokenizer without the patterns that words of letters don't need, unless that changes their ids."""
    definition = json.loads(tokenizer.to_str())
    normalizers = (definition["normalizer"] or {}).get("normalizers", [])
    normalizers[:] = [
        step for step in normalizers if step["type"] not in ("NFC", "Replace")
    ]
    splitters = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    splitters[:] = [
        {"type": "WhitespaceSplit"} if step["type"] == "Split" else step
        for step in splitters
    ]
    lean = Tokenizer.from_str(json.dumps(definition))
    letters = re.findall(_LETTER_PATTERN, "".join(map(chr, range(0x500))))
    probes = [" ".join(letters), "".join(letters)]
    return (
        lean
        if np.array_equal(_encode(lean, probes)[0], _encode(tokenizer, probes)[0])
        else tokenizer
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, and how many each has."""
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(encoded), ID_TYPE), np.array(
        [len(ids) for ids in encoded], np.int64
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for span in slice_by_text_bytes(texts, MAX_ENCODE_BYTES):
        yield span, *_encode(tokenizer, texts[span].to_pylist())


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, lean: Tokenizer, word_ends: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    words = split_words(texts)
    release_memory()
    # Parting words from their closing punctuation leaves far fewer distinct ones.
    parts = split_words(
        pc.replace_substring_regex(
            words.vocabulary,
            f"({_LETTER_PATTERN})({_TRAILING_PUNCTUATION_PATTERN}+)$",
            r"\1 \2",
        )
    )
    ids, lengths = _gather_token_ids(
        _encode_vocabulary(tokenizer, lean, parts.vocabulary, word_ends),
        parts.indices,
        parts.counts,
    )
    spellings = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids)
    offsets = lengths_to_offsets(words.counts)
    for span in slice_by_size(words.counts, WORDS_PER_OUTPUT_BATCH):
        yield span, *_gather_token_ids(
            spellings,
            words.indices[offsets[span.start] : offsets[span.stop]],
            words.counts[span],
        )


def _gather_token_ids(
    spellings: pa.Array, indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All ids of texts that have ``counts`` of the words at ``indices``, and how many each text has."""
    spelled = spellings.take(indices)
    return spelled.flatten().to_numpy(), np.diff(
        spelled.offsets.to_numpy()[lengths_to_offsets(counts)]
    )


def _encode_vocabulary(
    tokenizer: Tokenizer, lean: Tokenizer, vocabulary: pa.Array, word_ends: np.ndarray
) -> pa.Array:
    """The ids of each word. Words of letters go to the library as one string, and its word ends part them again."""
    is_plain = pc.match_substring_regex(vocabulary, f"^{_LETTER_PATTERN}+$").to_numpy(
        zero_copy_only=False
    )
    plain = vocabulary.filter(is_plain).cast(pa.string())
    others = vocabulary.filter(~is_plain)
    encoded = [_encode(tokenizer, [])]
    for span in slice_by_text_bytes(plain, JOINED_BYTES):
        words = plain[span]
        ids, _ = _encode(
            lean,
            pc.binary_join(
                pa.ListArray.from_arrays([0, len(words)], words), " "
            ).to_pylist(),
        )
        lengths = np.diff(np.flatnonzero(word_ends[ids]), prepend=-1)
        encoded.append(
            (ids, lengths)
            if len(lengths) == len(words)
            else _encode(tokenizer, words.to_pylist())
        )
    encoded += [(ids, lengths) for _, ids, lengths in _encode_texts(tokenizer, others)]
    ids, lengths = map(np.concatenate, zip(*encoded))
    places = (
        np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain)) - 1
    )
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids).take(places)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    definition, shortcut = shared.value
    tokenizer = Tokenizer.from_str(definition)
    encode = _encode_texts
    if shortcut:
        lean = Tokenizer(tokenizer.model)
        lean.normalizer, lean.pre_tokenizer, word_ends = shortcut
        encode = partial(_encode_by_word, lean=lean, word_ends=word_ends)
    for batch in rebatch_by_text_bytes(batches, VOCABULARY_BYTES):
        for span, ids, counts in encode(tokenizer, batch["text"]):
            ids = np.insert(ids, np.cumsum(counts), end_id)
            pieces = counts // max_tokens + 1
            owners = np.repeat(np.arange(len(counts)), pieces)
            numbers = np.arange(len(owners)) - lengths_to_offsets(pieces)[owners]
            lengths = np.minimum(counts[owners] + 1 - numbers * max_tokens, max_tokens)
            bounds = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][span].take(owners),
                    "piece": numbers.astype(np.int32),
                    "start": numbers * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )
