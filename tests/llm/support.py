"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "id_key content_key own_0 row size value name word count lines line host match page layout lot tie repeat "
    "position fingerprint digest first Score kept licenses removed_lines _salt a.b"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words=60):
    """Generate a deterministic sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "ru", "te", "sé", "po", "ni"], k=3))
        for _ in range(num_words)
    )


def make_document_table(rows):
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        dict(
            zip(("doc_id", "text", "source"), row), lang="en", n_chars=len(row[1] or "")
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark, rows):
    return spark.createDataFrame(make_document_table(rows))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, duplicate ids and duplicate rows."""
    long_text = "\n".join(generate_text(seed, 40) for seed in range(100, 1600))
    return [
        (1, None, None),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, long_text, "b"),
        (5, long_text + " more", "b"),
        (6, "x" * 70_000, "B"),
        (7, generate_text(7), "a"),
        (7, generate_text(7), "a"),
        (7, generate_text(8), "é"),
        (None, generate_text(7), None),
        (None, generate_text(9), "a"),
        (None, None, None),
        (-8, "One", "a"),
        (9, "ÄB ab  AB\x00 😀 <|endoftext|> ~ # a b c a b c\nsame\nsame\n\n", None),
    ]


def write_corpus(output_dir, rows, labels=(), pages=()):
    tables = {
        "labels": (labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})),
        "pages": (
            pages,
            pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}),
        ),
    }
    pq.write_table(make_document_table(rows), output_dir / "documents.parquet")
    for name, (values, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in values], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
