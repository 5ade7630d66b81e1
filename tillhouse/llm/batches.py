"""Helpers for processing Arrow batches of text within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Bytes of text a task processes at a time, since per-word arrays use far more memory than the text itself.
CHUNK_BYTES = 4 << 20
# Number of rows converted to Python objects at a time.
STEP_ROWS = 256


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batched_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Wrap a scalar function in a UDF that transfers data in Arrow batches."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                list(
                    map(
                        func,
                        *(
                            column.slice(start, STEP_ROWS).to_pylist()
                            for column in columns
                        ),
                    )
                ),
                return_type,
            )
            for start in range(0, len(columns[0]), STEP_ROWS)
        ]
        release_memory()
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, from_arrow_type(return_type))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` of ``text`` each. An oversized row gets its own batch."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_text_bytes(batch["text"], max_bytes)
        )
        release_memory()


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words from a batch of texts, so each distinct word is processed only once."""

    vocabulary: pa.Array
    indices: np.ndarray
    counts: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ended_by(self, end_token: str) -> EncodedWords:
        """Return a copy with ``end_token`` appended to each text."""
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([end_token], self.vocabulary.type)]
        )
        return EncodedWords(
            vocabulary,
            np.insert(self.indices, np.cumsum(self.counts), len(self.vocabulary)),
            self.counts + 1,
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace, treating nulls as empty strings."""
    tokens = pc.ascii_split_whitespace(
        texts.fill_null("") if texts.null_count else texts
    )
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_pos = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(indices, empty_pos),
        np.diff(offsets - np.searchsorted(empty_pos, offsets)),
    )
