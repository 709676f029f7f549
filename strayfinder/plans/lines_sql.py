"""DuckDB reference SQL for the queries on raw text lines."""

from strayfinder.plans.inputs_sql import CLASSIFIED_CTE, utc_date_sql

READ_LINES = "SELECT raw_line FROM point_lines"

COUNT_LINES = "SELECT count(*) AS n_lines FROM point_lines"

FILTER_COMPLETE_LINES = f"""
WITH {CLASSIFIED_CTE}
SELECT file_id, line_no, raw_line FROM classified WHERE kind <> 'incomplete'
"""

PARSE_POINTS = f"WITH {CLASSIFIED_CTE} SELECT * FROM parsed"

PARSE_POINTS_STRICT = f"""
WITH {CLASSIFIED_CTE}
SELECT file_id, line_no, x, y FROM classified WHERE is_strict
"""

CLASSIFY_MALFORMED_LINES = f"""
WITH {CLASSIFIED_CTE}
SELECT file_id, line_no, raw_line, defect_case FROM classified WHERE defect_case > 0
"""

LINE_RULE_COMPARISON = f"""
WITH {CLASSIFIED_CTE}
SELECT kind AS verdict, is_strict, defect_case, count(*) AS n_lines FROM classified GROUP BY ALL
"""

AUDIT_LINES = f"""
WITH {CLASSIFIED_CTE}
SELECT defect_case, raw_line, CAST(NULL AS BIGINT) AS total_lines
FROM classified WHERE defect_case > 0
UNION ALL
SELECT 0, NULL, count(*) FROM point_lines
"""

INGEST_POINT_LINES = f"""
WITH {CLASSIFIED_CTE}
SELECT source_id, {utc_date_sql("received_at")} AS received_date,
    count(DISTINCT file_id) AS n_files,
    count(*) AS n_lines,
    count(*) FILTER (kind = 'point') AS n_points,
    count(*) FILTER (kind = 'incomplete') AS n_incomplete,
    count(*) FILTER (kind = 'unparsable') AS n_unparsable
FROM classified GROUP BY ALL
"""
