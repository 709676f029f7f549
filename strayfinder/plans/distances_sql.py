"""Brute-force DuckDB reference SQL for the pairwise distance queries."""

from strayfinder.plans.inputs_sql import SCORED_CTE, flag_outliers_sql

_DISTANCE_EXPR = "sqrt((a.x_norm - b.x_norm) ** 2 + (a.y_norm - b.y_norm) ** 2)"

_DISTANCE_SUM_CTE = f"""{SCORED_CTE},
summed AS (
    SELECT a.point_id, a.x, a.y, cluster_no, count(*) AS n, fsum({_DISTANCE_EXPR}) AS score
    FROM scored a JOIN scored b USING (cluster_no) GROUP BY ALL
)"""

PAIRWISE_DISTANCE_SUM = (
    f"WITH {_DISTANCE_SUM_CTE} SELECT point_id, cluster_no, n, score FROM summed"
)

PAIRWISE_DISTANCE_OUTLIERS = f"""
WITH {_DISTANCE_SUM_CTE}
SELECT point_id, x, y, cluster_no, score, threshold FROM {flag_outliers_sql("summed")} WHERE is_outlier
"""

DETECTOR_AGREEMENT = f"""
WITH {_DISTANCE_SUM_CTE}
SELECT point_id, c.cluster_no, c.score AS center_score, p.score AS pairwise_score,
    c.is_outlier AS by_center, p.is_outlier AS by_pairwise
FROM {flag_outliers_sql("scored")} c JOIN {flag_outliers_sql("summed")} p USING (point_id)
WHERE by_center OR by_pairwise
"""

CLUSTER_MEDOIDS = f"""
WITH {_DISTANCE_SUM_CTE},
tied AS (
    SELECT * FROM summed QUALIFY score <= min(score) OVER (PARTITION BY cluster_no) * (1 + 1e-9)
)
SELECT cluster_no, point_id, x, y, score FROM tied
QUALIFY row_number() OVER (PARTITION BY cluster_no ORDER BY point_id) = 1
"""

NEIGHBOR_DISTANCE_OUTLIERS = f"""
WITH {SCORED_CTE},
summed AS (
    SELECT point_id, x, y, cluster_no, coalesce(list_sum(distances), 0) AS score
    FROM scored LEFT JOIN (
        SELECT a.point_id, min({_DISTANCE_EXPR}, 10) AS distances
        FROM scored a JOIN scored b ON a.point_id <> b.point_id GROUP BY ALL
    ) USING (point_id)
)
SELECT point_id, x, y, cluster_no, score, threshold FROM {flag_outliers_sql("summed")} WHERE is_outlier
"""
