"""DuckDB reference SQL that the tests use to verify the final counts of the cleaning stream."""

from tillhouse.plans.clean_sql import QUARANTINE_REJECTED_LINES

STREAM_CLEAN_AND_QUARANTINE = f"""
SELECT received_on, count(*) - count(q.line_id) AS staged_count, count(q.line_id) AS quarantined_count,
       count(*) FILTER (bad_order_date) AS bad_order_dates, count(*) FILTER (bad_ship_date) AS bad_ship_dates,
       count(*) FILTER (missing_region) AS missing_regions
FROM order_lines l LEFT JOIN ({QUARANTINE_REJECTED_LINES}) q ON q.line_id = l.line_id GROUP BY received_on
"""
