"""DuckDB reference SQL for the deterministic fitting queries."""

from strayfinder.plans.inputs_sql import (
    CENTER_LIST_EXPR,
    CLASSIFIED_CTE,
    MAIN_CENTERS_CTE,
    STORED_CTE,
    flag_outliers_sql,
    scale_by_model_sql,
    nearest,
    minmax_scale_sql,
)


def _nearest_center_sql(centers: str) -> str:
    return nearest(
        f"(SELECT *, (SELECT {CENTER_LIST_EXPR} FROM {centers}) AS centers FROM scaled)"
    )


def _lloyd_iterations_sql(
    initial_centers: str, max_iter: int, tol: float, update_filter: str = "true"
) -> str:
    """Build the ``history`` and ``final`` CTEs for Lloyd's algorithm on the ``scaled`` points.

    Only points that match ``update_filter`` contribute to center updates.
    """
    return f"""
history AS (
    SELECT 0 AS round_no, cluster_no, 0::BIGINT AS n, 0::BIGINT AS n_kept, 0::DOUBLE AS cost,
        cx, cy, 'infinity'::DOUBLE AS moved
    FROM {initial_centers}
    UNION ALL (
        WITH standing AS (
            SELECT * FROM history QUALIFY max(moved) OVER () > {tol} AND round_no < {max_iter}
        ),
        pulls AS (
            SELECT cluster_no, count(*) AS n, count(*) FILTER ({update_filter}) AS n_kept,
                sum(score * score) AS cost,
                avg(x_norm - cx) FILTER ({update_filter}) AS dx, avg(y_norm - cy) FILTER ({update_filter}) AS dy
            FROM {flag_outliers_sql(_nearest_center_sql("standing"))} GROUP BY cluster_no
        )
        SELECT round_no + 1, cluster_no,
            coalesce(p.n, 0), coalesce(p.n_kept, 0), coalesce(p.cost, 0),
            cx + coalesce(dx, 0), cy + coalesce(dy, 0), coalesce(sqrt(dx * dx + dy * dy), 0)
        FROM standing LEFT JOIN pulls p USING (cluster_no)
    )
),
final AS (SELECT * FROM history QUALIFY round_no = max(round_no) OVER ())"""


DETECT_OUTLIERS_WARM_START = f"""
WITH RECURSIVE {CLASSIFIED_CTE}, {MAIN_CENTERS_CTE},
scaled AS MATERIALIZED {minmax_scale_sql("parsed")},
{_lloyd_iterations_sql("main_centers", 50, 0.0001)}
SELECT x, y, cluster_no, score, threshold FROM {flag_outliers_sql(_nearest_center_sql("final"))} WHERE is_outlier
"""

EVENT_OUTLIERS = f"""
WITH RECURSIVE typed AS (
    SELECT event_id, value AS x,
        CASE WHEN json_type(TRY_CAST(props AS JSON), '$.k') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN TRY_CAST(json_extract_string(TRY_CAST(props AS JSON), '$.k') AS DOUBLE) END AS y
    FROM events
),
scaled AS MATERIALIZED {minmax_scale_sql("typed WHERE isfinite(x) AND isfinite(y)")},
first_five AS (
    SELECT CAST(row_number() OVER (ORDER BY event_id, x, y) - 1 AS INT) AS cluster_no,
        x_norm AS cx, y_norm AS cy
    FROM scaled QUALIFY cluster_no < 5
),
{_lloyd_iterations_sql("first_five", 5, -1)}
SELECT event_id, x, y, cluster_no, score FROM {flag_outliers_sql(_nearest_center_sql("final"))} WHERE is_outlier
"""

KMEANS_REFIT = f"""
WITH RECURSIVE {STORED_CTE}, {MAIN_CENTERS_CTE},
scaled AS MATERIALIZED {scale_by_model_sql("stored")},
{_lloyd_iterations_sql("main_centers", 50, 0.0001)}
SELECT round_no, cluster_no, n, cost, cx, cy FROM history WHERE round_no > 0
"""

KMEANS_WITHOUT_OUTLIERS = f"""
WITH RECURSIVE {STORED_CTE}, {MAIN_CENTERS_CTE},
scaled AS MATERIALIZED {scale_by_model_sql("stored")},
{_lloyd_iterations_sql("main_centers", 10, -1, "NOT is_outlier")}
SELECT cluster_no, cx, cy, n_kept, n - n_kept AS n_outliers FROM final
"""

FARTHEST_FIRST_CENTERS = f"""
WITH RECURSIVE {STORED_CTE},
covered AS (
    SELECT 1 AS pick_no, point_id, x_norm, y_norm, CAST(NULL AS DOUBLE) AS gap
    FROM {minmax_scale_sql("stored")}
    UNION ALL
    SELECT pick_no + 1, point_id, x_norm, y_norm, least(gap, sqrt(
        (x_norm - first(x_norm) OVER w) ** 2 + (y_norm - first(y_norm) OVER w) ** 2))
    FROM covered WHERE pick_no < 50 WINDOW w AS (ORDER BY gap DESC, point_id)
)
SELECT * FROM covered WHERE gap IS NULL OR gap > 0
QUALIFY row_number() OVER (PARTITION BY pick_no ORDER BY gap DESC, point_id) = 1
"""
