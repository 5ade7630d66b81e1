import pytest

from tests.llm.support import make_edge_case_rows, read, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, small_dir):
    """Write the smallest sample corpus plus the edge-case rows and return the directory."""
    sample_rows = [
        (100 + row["doc_id"], row["text"], row["source"])
        for row in read(small_dir, "documents")
    ]
    labels = [(100 + row["doc_id"], row["toxic"]) for row in read(small_dir, "labels")]
    edge_case_labels = [(None, 1), (1, 0), (2, None), (7, 0), (7, 0), (99, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        make_edge_case_rows() + sample_rows,
        edge_case_labels + labels,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"), [])


@pytest.fixture(scope="session")
def spark_in_pieces(spark):
    """Return a session with tiny Arrow batches and with auto-broadcast and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session
