from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import assert_matches_sql
from tillhouse.llm.quality import remove_frequent_lines
from tillhouse.llm.queries import quality_verdicts
from tillhouse.llm.queries_sql import TEXT_STATISTICS


def test_text_statistics_match_sql(spark, corpus_dir):
    quality_df = quality_verdicts(spark, corpus_dir)
    assert_matches_sql(
        quality_df.drop("kept", "removed_lines", "remaining_share"),
        corpus_dir,
        TEXT_STATISTICS,
    )
    rows = quality_df.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    assert sum(row.kept for row in rows) > 0.98 * sum(
        not row.base_failed for row in rows
    )


def test_removes_frequent_lines_per_host(spark_in_pieces):
    rows = [
        (n, f"Page {n}: Sign in!\n{generate_text(n)}\n---\n  SIGN UP ", None)
        for n in range(4)
    ]
    rows += [
        (10, f"Page 1: Sign in!\n{generate_text(10)}", "other"),
        (11, "sign up\nok\nsign up", None),
        (12, None, None),
    ]
    result = collect_by_id(
        remove_frequent_lines(
            documents(spark_in_pieces, rows), max_documents=3, max_share=1.0
        )
    )
    assert (result[0].text, result[0].removed_lines, result[0].kept) == (
        f"{generate_text(0)}\n---",
        [0, 3],
        True,
    )
    assert (result[10].text, result[10].removed_lines, result[10].kept) == (
        rows[4][1],
        [],
        True,
    )
    assert (result[11].text, result[11].remaining_share, result[11].kept) == (
        "ok",
        2 / 14,
        False,
    )
    assert (result[12].text, result[12].removed_lines, result[12].kept) == (
        None,
        [],
        False,
    )


def test_thresholds_are_exclusive_and_count_distinct_documents(spark):
    rows = [
        (
            n,
            "at the limit\n" * 5 * (n < 4) + "above it\n" * (n < 5) + generate_text(n),
            "a",
        )
        for n in range(20)
    ]
    result = remove_frequent_lines(
        documents(spark, rows + rows[:1] * 3), max_share=0.2
    ).collect()
    assert len(result) == 23
    assert sum("at the limit" in row.text for row in result) == 7 and not any(
        "above" in row.text for row in result
    )
