import pytest

from tests.support import assert_matches_sql, rows_of
from tillhouse.operators.cleaning import clean_lines, rejected_lines
from tillhouse.plans import clean_sql
from tillhouse.plans.clean import clean, clean_order_lines, quarantine
from tillhouse.schema import ORDER_LINES, MissingColumnsError
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_output, read_table


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, ORDER_LINES)


def test_missing_columns_fail_before_any_write(raw, tmp_path):
    with pytest.raises(MissingColumnsError, match="city, profit"):
        clean(raw.drop("profit", "city"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_rejects_stored_table_with_missing_column(spark, raw, tmp_path):
    raw.drop("sales").write.parquet(f"{tmp_path}/order_lines.parquet")
    with pytest.raises(MissingColumnsError, match="sales"):
        clean_order_lines(spark, str(tmp_path))


def test_rerun_overwrites_staging_and_reports(spark, raw, awkward_dir, tmp_path):
    clean(raw, str(tmp_path))
    assert_matches_sql(
        clean(raw, str(tmp_path)), awkward_dir, clean_sql.CLEAN_ORDER_LINES
    )
    reports = {
        "invalid_order_dates": clean_sql.INVALID_ORDER_DATES,
        "invalid_regions": clean_sql.INVALID_REGIONS,
    }
    for name, sql in reports.items():
        assert_matches_sql(
            read_output(spark, f"{tmp_path}/reports/{name}"), awkward_dir, sql
        )


def test_every_line_is_either_cleaned_or_rejected(raw):
    output_ids = rows_of(clean_lines(raw), "line_id") + rows_of(
        rejected_lines(raw), "line_id"
    )
    assert sorted(output_ids) == rows_of(raw, "line_id")


def test_overlapping_runs_quarantine_each_line_once(spark, raw, tmp_path):
    store = TableStore(spark, str(tmp_path))
    quarantine(raw.filter("line_id < 2000"), store)
    quarantine(raw, store)
    quarantined_df = quarantine(raw, store)
    assert set(raw.columns) < set(quarantined_df.columns)
    assert rows_of(quarantined_df) == rows_of(rejected_lines(raw))
