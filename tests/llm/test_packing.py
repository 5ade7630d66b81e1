import os
import random
import zlib
from collections import Counter
from itertools import chain, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, generate_text, read, with_conflicting_columns
from tillhouse.llm.bin_completion import best_fit, lower_bound, pack_bins
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.queries import TOKENIZER_FILE, packed_pieces
from tillhouse.llm.tokenization import tokenize_into_pieces


def tokenizer_path(file_name):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def brute_force_min_bins(sizes, capacity):
    def count_next_fit_bins(ordered_sizes):
        num_bins = remaining = 0
        for size in ordered_sizes:
            num_bins, remaining = (
                (num_bins, remaining - size)
                if size <= remaining
                else (num_bins + 1, capacity - size)
            )
        return num_bins

    return min(map(count_next_fit_bins, set(permutations(sizes))))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(4, 11), max_size=7) | st.lists(st.integers(1, 20), max_size=7)
)
def test_small_packings_are_optimal(sizes):
    bins = pack_bins(sizes, 20, 10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 20 for items in bins
    )
    assert lower_bound(sizes, 20) <= len(bins) == brute_force_min_bins(sizes, 20)


def test_search_finds_known_perfect_packings_that_best_fit_misses():
    rng, best_fit_misses = random.Random(1), 0
    for _ in range(50):
        pairs = [(rng.randint(20, 45), rng.randint(20, 40)) for _ in range(6)]
        sizes = [size for a, b in pairs for size in (a, b, 100 - a - b)]
        bins = pack_bins(sizes, 100, 10**6)
        assert list(map(sum, bins)) == [100] * 6 and sorted(chain(*bins)) == sorted(
            sizes
        )
        assert pack_bins(sizes, 100, 0) == best_fit(sizes, 100)
        best_fit_misses += len(best_fit(sizes, 100)) > 6
    assert best_fit_misses > 40


def test_pieces_match_tokenizer_output_and_are_tightly_packed(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    expected = Counter()
    for row in read(corpus_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected[
                row["doc_id"],
                piece,
                start,
                len(ids[start:][:4096]),
                zlib.crc32(ids[start:][:4096]),
            ] += 1
    rows = packed_pieces(spark, corpus_dir).orderBy("offset").collect()
    seq_lengths = Counter()
    assert Counter(row[:5] for row in rows) == expected
    for row in rows:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) <= lower_bound([row.length for row in rows], 4096) + 1
    )


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    rng = random.Random(1)
    fragments = [
        *"#$*)\"abJİßΣяЙé  .,,!?'sst\n\x0b\x1c\xa0\u0301\u030c\u037e1²😀",
        "<|endoftext|>",
        "</w>",
    ]
    docs = documents(
        spark, [(n, "".join(rng.choices(fragments, k=n % 30))) for n in range(10_000)]
    )
    path = tokenizer_path(TOKENIZER_FILE)
    full_text_df, per_word_df = (
        tokenize_into_pieces(docs, path, end_id=1, max_tokens=16, by_word=by_word)
        for by_word in (False, True)
    )
    assert full_text_df.collect() == per_word_df.collect()


def test_sequences_from_multiple_shards_decode_to_original_texts(spark_in_pieces):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = {n: generate_text(n, n % 30) for n in range(200)}
    pieces_df = tokenize_into_pieces(
        documents(spark_in_pieces, texts.items()), path, end_id=50256, max_tokens=64
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64, shard_pieces=40)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = {n: [] for n in texts}
    for row in packed_df.orderBy("piece").collect():
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert Tokenizer.from_file(path).decode_batch(list(ids_by_doc.values())) == list(
        texts.values()
    )


def test_shard_remainders_are_packed_together(spark):
    packed_df = pack_pieces(
        spark.range(1000).selectExpr("id", "1 AS length"), 40, shard_pieces=50
    )
    assert set(Counter(row.sequence_id for row in packed_df.collect()).values()) == {40}


def test_rejects_invalid_input(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(None,), (0,), (8,), (9,)], "length int"), 8)
    with pytest.raises(ValueError, match="each word on its own"):
        tokenize_into_pieces(
            documents(spark, []),
            tokenizer_path("byte_bpe_50k.json"),
            end_id=1,
            max_tokens=8,
            by_word=True,
        )
