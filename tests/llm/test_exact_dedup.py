import random

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.llm.support import documents, make_edge_case_rows, write_corpus
from tests.support import assert_matches_sql
from tillhouse.llm import exact_dedup
from tillhouse.llm.queries import exact_duplicates
from tillhouse.llm.queries_sql import EXACT_DUPLICATES
from tillhouse.llm.rows import ROW_KEY_COLUMNS


def test_duplicate_groups_match_sql(spark, corpus_dir):
    assert_matches_sql(
        exact_duplicates(spark, corpus_dir), corpus_dir, EXACT_DUPLICATES
    )


@pytest.mark.parametrize("places", [2, 2**62])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark_in_pieces, tmp_path, monkeypatch, places
):
    monkeypatch.setattr(
        exact_dedup, "placement", lambda value: pmod(xxhash64(value), lit(places))
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé", [4, 1], k=rng.randrange(7))) for _ in range(200)
    ] + ["aaaaaaa"] * 100
    rows = list(enumerate([*texts, "a ", "A"]))
    groups_df = exact_dedup.find_exact_duplicate_groups(
        documents(spark_in_pieces, rows), block_bytes=3
    )
    assert_matches_sql(
        groups_df.drop(*ROW_KEY_COLUMNS), write_corpus(tmp_path, rows), EXACT_DUPLICATES
    )


def test_keeps_one_row_per_distinct_text(spark):
    deduped_rows = exact_dedup.drop_exact_duplicates(
        documents(spark, make_edge_case_rows()), block_bytes=1 << 18
    ).collect()
    assert sorted(row.text or "" for row in deduped_rows) == sorted(
        {text or "" for _, text, _ in make_edge_case_rows()}
    )
