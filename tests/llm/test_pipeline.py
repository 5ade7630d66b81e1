"""Tests for the corpus pipeline and for invariants shared by all operators."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_executed_plan, run_checks_concurrently
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import remove_repeated_blocks
from tillhouse.llm.quality import remove_frequent_lines
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity
from tillhouse.runtime import materialize

NATIVE_QUERIES = ("quality_verdicts", "source_mix", "license_findings")
QUERIES = (
    *NATIVE_QUERIES,
    "toxicity_scores",
    "deduplicated_lines",
    "exact_duplicates",
    "page_texts",
    "language_model_scores",
    "packed_pieces",
    "near_duplicates",
)
# Each operator is paired with the conflicting columns that it drops or overwrites.
OPERATORS = {
    "toxicity": (lambda docs: score_toxicity(docs, ToxicityModel()), ["Score"]),
    "quality": (remove_frequent_lines, ["kept", "removed_lines"]),
    "lines": (remove_repeated_blocks, ["removed_lines"]),
    "exact": (drop_exact_duplicates, []),
    "licenses": (scan_licenses, ["licenses"]),
    "model": (
        lambda docs: score_documents(
            docs, train_language_model(docs.limit(0), updates=1)
        ),
        CONFLICTING_COLUMNS,
    ),
}


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_corpus_dir):
    jobs = {name: getattr(queries, name) for name in QUERIES} | {
        "pipeline": corpus_pipeline.run
    }
    return run_checks_concurrently(
        request, lambda name: jobs[name](spark, empty_corpus_dir).collect()
    )


@pytest.mark.parametrize("name", [*QUERIES, "pipeline"])
def test_empty_input_returns_empty_output(empty_runs, name):
    assert empty_runs[name].result() == []


@pytest.fixture(scope="module")
def clashing_runs(request, spark):
    docs = with_conflicting_columns(documents(spark, [(1, generate_text(1))]))
    return run_checks_concurrently(
        request, lambda name: OPERATORS[name][0](docs).collect()
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_conflicting_column_names(clashing_runs, name):
    (row,) = clashing_runs[name].result()
    assert {column for column, value in row.asDict().items() if value == "mine"} == {
        *CONFLICTING_COLUMNS
    } - {*OPERATORS[name][1]}


@pytest.mark.parametrize("name", NATIVE_QUERIES)
def test_native_query_plans_contain_no_python_operators(
    spark, small_dir, monkeypatch, name
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_executed_plan(getattr(queries, name)(spark, small_dir)))
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, corpus_dir):
    docs = with_conflicting_columns(queries.read_documents(spark, corpus_dir))
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, corpus_dir))
        assert result_df.count() > 0.8 * docs.count()
        if name != "packing":
            assert (
                result_df.dtypes == docs.dtypes
                and result_df.where("Score != 'mine' OR row != 'mine'").isEmpty()
            )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The abusive text is synthetic test data.
    texts = {n: generate_text(n, 400) for n in range(8)}
    texts |= {
        10: "You idiot. I will hurt you.",
        11: texts[0],
        12: texts[1].replace("k", "K"),
        13: f"{texts[2]}\nrest",
    }
    data_dir = write_corpus(tmp_path, [(n, text, "only") for n, text in texts.items()])
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    copy_counts = Counter(row.doc_id for row in pieces)
    assert set(copy_counts) == {*range(8), 13} and set(copy_counts.values()) == {1, 2}
    assert {row.length for row in pieces if row.doc_id == 13} == {2}
