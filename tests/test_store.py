from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.support import rows_of
from tillhouse.runtime import run_concurrently, get_shared_folder, temporary_folder
from tillhouse.schema import DIM_DATE, FACT_SALES
from tillhouse.sources import files
from tillhouse.sources.outputs import replace_output
from tillhouse.sources.store import ConcurrentCommitError, TableStore
from tillhouse.sources.tables import read_output, read_table, write_table


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/a store/")


def test_create_initializes_empty_table_with_schema(spark, store):
    store.create([DIM_DATE])
    store.create([DIM_DATE])
    assert store.latest_version().number == 1
    dates_df = read_table(spark, store.location, DIM_DATE)
    assert dates_df.isEmpty() and dates_df.dtypes[:2] == [
        ("date_id", "date"),
        ("year", "int"),
    ]
    with pytest.raises(AnalysisException, match="fact_sales"):
        read_table(spark, store.location, FACT_SALES)


def test_append_rejects_schema_mismatch(spark, store):
    store.append("numbers", spark.range(1))
    with pytest.raises(TypeError, match="id bigint"):
        store.append("numbers", spark.range(1).selectExpr("string(id) AS id"))
    assert rows_of(store.tables()["numbers"]) == [(0,)]


def test_latest_version_returns_most_recent_commit(store):
    for version_number in range(1, 40):
        with store.transaction() as txn:
            txn.version.marks["count"] = version_number
        assert store.latest_version().number == version_number


def test_snapshot_is_isolated_from_later_commits(spark, store):
    store.append("numbers", spark.range(2))
    first = store.tables()
    store.append("numbers", spark.range(2, 3))
    second = store.tables()
    with store.transaction() as txn:
        txn.replace("numbers", second["numbers"].filter("id > 1"))

    assert (
        rows_of(first["numbers"])
        == rows_of(store.tables(version=1)["numbers"])
        == [(0,), (1,)]
    )
    assert (
        rows_of(second.since(first)["numbers"])
        == rows_of(store.tables()["numbers"])
        == [(2,)]
    )
    assert second.only_appended(first, "numbers") and not store.tables().only_appended(
        first, "numbers"
    )


def test_conflicting_transaction_is_not_committed(spark, store):
    with pytest.raises(ConcurrentCommitError), store.transaction() as stale_txn:
        stale_txn.append("numbers", spark.range(5))
        TableStore(spark, store.location).append("numbers", spark.range(1))
    assert rows_of(store.tables()["numbers"]) == [(0,)]


def test_output_replacement_is_atomic_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(FileNotFoundError):
        read_output(spark, str(tmp_path))
    write_table(spark.range(1), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        replace_output(
            spark,
            str(tmp_path),
            spark.range(1).selectExpr("bigint(raise_error('lost'))").write.parquet,
        )
    assert rows_of(read_output(spark, str(tmp_path))) == [(0,)]

    write_table(spark.range(5, 6), str(tmp_path))
    assert rows_of(read_output(spark, str(tmp_path))) == [(5,)]
    assert (tmp_path / "notes.txt").exists()


def test_temporary_folder_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        assert (
            folder.startswith(get_shared_folder(spark))
            and Path(urlparse(folder).path).is_dir()
        )
    assert not files.exists(spark, folder)


def test_existing_folder_is_not_reused_or_deleted_as_temporary(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))
    files.delete_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
