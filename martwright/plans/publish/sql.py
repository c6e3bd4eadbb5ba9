"""DuckDB SQL for the expected results of the publishing jobs. JSON text is omitted because its formatting can vary."""

from __future__ import annotations

from martwright.plans.reports.sql import (
    REPORT_ROW_COUNTS,
    SALES_MART,
    STANDARD_REPORTS,
    total,
)
from martwright.plans.reports.standard import REPORTS

NUMBERED_ROWS = " UNION ALL ".join(f"""
    SELECT *, row_number() OVER (ORDER BY report_rank, entity_key) AS record_no
    FROM (
        SELECT '{report.name}' AS report, ({report.entity_key})::BIGINT AS entity_key,
               coalesce({report.entity_name}, '') AS entity_name, coalesce({report.revenue}, 0) AS revenue,
               {report.rank or "NULL"}::BIGINT AS report_rank
        FROM ({STANDARD_REPORTS[report.name]}))""" for report in REPORTS)

PUBLISHED_ROWS = f"SELECT * EXCLUDE (record_no) FROM ({NUMBERED_ROWS})"

NODE_COUNTS = f"SELECT * FROM ({REPORT_ROW_COUNTS}) WHERE row_count > 0 ORDER BY report"

KEY_VALUE_ENTRIES = f"""
    SELECT concat('report:', report, ':', record_no) AS key, entity_key, revenue, NULL::BIGINT AS row_count
    FROM ({NUMBERED_ROWS})
    UNION ALL
    SELECT concat('report:', report, ':count'), NULL, NULL, row_count FROM ({REPORT_ROW_COUNTS})"""

_LOOKUP_KEYS = [
    f"report:{report.name}:{suffix}"
    for report in REPORTS
    for suffix in ("1", "count", "0")
]
LOOKUP_RECORDS = f"""
    SELECT requested.key, entries.key IS NOT NULL AS found, entity_key, revenue, row_count
    FROM (SELECT unnest({_LOOKUP_KEYS}) AS key) requested
    LEFT JOIN ({KEY_VALUE_ENTRIES}) entries ON entries.key = requested.key"""

PUBLISHED_COUNTS = f"""
    SELECT target, report, row_count, row_count AS expected_count,
           if(target = 'key_value', row_count, NULL) AS declared_count
    FROM (SELECT unnest(['column', 'document', 'wide_row', 'graph', 'key_value']) AS target, *
          FROM ({REPORT_ROW_COUNTS}))"""

LATEST_YEAR_CUSTOMERS = f"""
    SELECT (row_number() OVER (ORDER BY amount DESC NULLS LAST, orders_count DESC, customer_key))::VARCHAR AS id,
           customer_key, coalesce(amount, 0) AS total_purchase_amount, orders_count
    FROM (
        SELECT customer_key, {total("sale_total_price")} AS amount, count(*) AS orders_count
        FROM (SELECT * FROM ({SALES_MART}) QUALIFY year = max(year) OVER ())
        GROUP BY customer_key)"""
