"""DuckDB reference SQL for the centroid-distance outlier queries."""

from strayfinder.plans.inputs_sql import (
    ARRIVED_CTE,
    CLASSIFIED_CTE,
    FLAGGED_CTE,
    SCORED_CTE,
    SCORED_BY_ALL_MODELS_CTE,
    assign_clusters_sql,
    flag_outliers_sql,
    minmax_scale_sql,
    threshold,
    utc_date_sql,
)

_LABELS = """
verdicts AS (
    SELECT point_id, reviewed_at, is_faulty FROM point_reviews WHERE is_faulty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""


def _sigma_sweep_cte(n_sigma_expr: str) -> str:
    """Build CTEs that compute ``is_outlier`` for each scored point and ``n_sigma`` value."""
    return f"""
multipliers AS (SELECT {n_sigma_expr} AS n_sigma),
swept AS (
    SELECT point_id, cluster_no, n_sigma,
        count(*) OVER w > n_sigma * n_sigma + 1
            AND score > {threshold("OVER w", n_sigma="n_sigma")} AS is_outlier
    FROM (SELECT point_id, cluster_no, score, {n_sigma_expr} AS n_sigma FROM scored)
    WINDOW w AS (PARTITION BY n_sigma, cluster_no)
)"""


SIGMA_FILTER = f"""
WITH measured AS (SELECT *, value AS score FROM events WHERE isfinite(value))
SELECT event_id, event_type, value, threshold
FROM {flag_outliers_sql("measured", "event_type")} WHERE is_outlier
"""

CENTER_DISTANCE_OUTLIERS = f"""
WITH {FLAGGED_CTE}
SELECT point_id, x, y, cluster_no, score, threshold FROM judged WHERE is_outlier
"""

OUTLIERS_BY_CLUSTER = f"""
SELECT cluster_no, count(*) AS n_outliers,
    list(struct_pack(point_id, x, y) ORDER BY point_id) AS outliers
FROM ({CENTER_DISTANCE_OUTLIERS}) GROUP BY cluster_no
"""

OUTLIER_CHUNKS_BY_CLUSTER = f"""
SELECT cluster_no, chunk_no, count(*)::INT AS n,
    list(struct_pack(point_id, x, y) ORDER BY point_id) AS outliers
FROM (
    SELECT *, (row_number() OVER (PARTITION BY cluster_no ORDER BY point_id) - 1) // 25 AS chunk_no
    FROM ({CENTER_DISTANCE_OUTLIERS}))
GROUP BY cluster_no, chunk_no
"""

FLATTEN_OUTLIERS = f"SELECT x, y FROM ({CENTER_DISTANCE_OUTLIERS})"

TOP_SCORES_PER_CLUSTER = f"""
WITH {FLAGGED_CTE}
SELECT cluster_no,
    row_number() OVER (PARTITION BY cluster_no ORDER BY score DESC, point_id)::INT AS rank_no,
    point_id, x, y, score, is_outlier
FROM judged QUALIFY rank_no <= 10
"""

OUTLIER_RANKING = f"""
WITH {SCORED_CTE},
standardized AS (
    SELECT point_id, cluster_no,
        CASE WHEN min(score) OVER w = max(score) OVER w THEN 0
             ELSE round((score - avg(score) OVER w) / stddev_pop(score) OVER w, 4) END AS z_score
    FROM scored WINDOW w AS (PARTITION BY cluster_no)
)
SELECT *, rank() OVER (ORDER BY z_score DESC) AS rank_no FROM standardized
"""

OUTLIER_RATE_BY_SOURCE_DAY = f"""
WITH {FLAGGED_CTE}
SELECT source_id, {utc_date_sql("observed_at")} AS observed_date,
    count(*) AS n_points, count(*) FILTER (is_outlier) AS n_outliers,
    n_outliers / n_points AS outlier_rate, max(score) AS max_score
FROM judged GROUP BY source_id, observed_date
"""

SMALL_CLUSTER_POINTS = f"""
WITH {SCORED_CTE},
sizes AS (
    SELECT cluster_no, cx, cy, count(*) AS n,
        n <= 17 OR n * 1000 < (SELECT count(*) FROM stored) AS is_small
    FROM scored GROUP BY cluster_no, cx, cy
)
SELECT point_id, own.cluster_no, own.n, other.cluster_no AS large_cluster_no,
    sqrt((x_norm - other.cx) ** 2 + (y_norm - other.cy) ** 2) AS distance
FROM scored JOIN sizes own ON own.cluster_no = scored.cluster_no AND own.is_small
LEFT JOIN sizes other ON NOT other.is_small
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, other.cluster_no) = 1
"""

MEDIAN_RULE_OUTLIERS = f"""
WITH {SCORED_CTE},
centred AS (
    SELECT point_id, cluster_no, score, median(score) OVER (PARTITION BY cluster_no) AS score_median
    FROM scored
)
SELECT *, median(abs(score - score_median)) OVER (PARTITION BY cluster_no) AS score_mad,
    score_median + 4 * 1.4826 * score_mad AS threshold
FROM centred QUALIFY score > threshold
"""

SIGMA_CLIPPING = f"""
WITH RECURSIVE {SCORED_CTE},
clipped AS (
    SELECT point_id, cluster_no, score, 0 AS round_no, 0::DOUBLE AS threshold, false AS is_outlier
    FROM scored
    UNION ALL (
        WITH remaining AS (
            SELECT point_id, cluster_no, score, round_no + 1 AS round_no
            FROM clipped WHERE NOT is_outlier AND round_no < 50
        )
        SELECT * FROM {flag_outliers_sql("remaining")}
        QUALIFY bool_or(is_outlier) OVER (PARTITION BY cluster_no)
    )
)
SELECT * EXCLUDE (is_outlier) FROM clipped WHERE is_outlier
"""

SIGMA_SWEEP = f"""
WITH {SCORED_CTE}, {_sigma_sweep_cte("unnest(range(4, 13)) / 2")}
SELECT n_sigma, count(*) FILTER (is_outlier) AS n_outliers,
    count(DISTINCT cluster_no) FILTER (is_outlier) AS n_clusters, count(point_id) AS n_points
FROM multipliers LEFT JOIN swept USING (n_sigma) GROUP BY n_sigma
"""

TUNE_SIGMA = f"""
WITH {SCORED_CTE}, {_LABELS}, {_sigma_sweep_cte("unnest(range(4, 25)) / 4")},
measured AS (
    SELECT n_sigma, {utc_date_sql("reviewed_at")} >= DATE '2024-03-22' AS is_test,
        2 * count(*) FILTER (is_outlier AND is_faulty) AS hits,
        hits / nullif(hits + count(*) FILTER (is_outlier <> is_faulty), 0) AS f1
    FROM swept JOIN verdicts USING (point_id) GROUP BY n_sigma, is_test
)
SELECT n_sigma,
    coalesce(max(f1) FILTER (NOT is_test), 0) AS train_f1,
    coalesce(max(f1) FILTER (is_test), 0) AS test_f1,
    row_number() OVER (ORDER BY train_f1 DESC, n_sigma DESC) = 1 AS is_chosen
FROM multipliers LEFT JOIN measured USING (n_sigma) GROUP BY n_sigma
"""

DETECTOR_EVALUATION = f"""
WITH {SCORED_BY_ALL_MODELS_CTE}, {_LABELS},
labelled AS (
    SELECT * FROM {flag_outliers_sql("scored", "model_name, cluster_no")} JOIN verdicts USING (point_id)
)
SELECT model_name,
    count(*) FILTER (is_outlier AND is_faulty) AS tp,
    count(*) FILTER (is_outlier AND NOT is_faulty) AS fp,
    count(*) FILTER (NOT is_outlier AND is_faulty) AS fn,
    count(*) FILTER (NOT is_outlier AND NOT is_faulty) AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate,
    tp / nullif(tp + fn, 0) AS recall_rate
FROM models LEFT JOIN labelled USING (model_name) GROUP BY model_name
"""

OUTLIER_VOTES = f"""
WITH {SCORED_BY_ALL_MODELS_CTE}
SELECT point_id, CAST(count(*) AS INT) AS votes,
    string_agg(model_name, ',' ORDER BY model_name) AS model_names,
    2 * count(*) > (SELECT count(*) FROM models) AS is_majority
FROM {flag_outliers_sql("scored", "model_name, cluster_no")} WHERE is_outlier GROUP BY point_id
"""

SCORE_LINES_WITH_SAVED_MODEL = f"""
WITH {SCORED_CTE}, {CLASSIFIED_CTE},
baseline AS (SELECT cluster_no, {threshold()} AS threshold FROM scored GROUP BY cluster_no)
SELECT file_id, line_no, x, y, cluster_no, score, threshold
FROM {assign_clusters_sql("parsed")} LEFT JOIN baseline USING (cluster_no)
WHERE score > threshold OR threshold IS NULL
"""

CLEAN_AND_RESCALE = f"""
WITH {FLAGGED_CTE}, kept AS (SELECT point_id, x, y FROM judged WHERE NOT is_outlier)
SELECT * FROM {minmax_scale_sql("kept")}
"""

OUTLIER_TABLE_MERGE = f"""
WITH {FLAGGED_CTE}, {ARRIVED_CTE},
together AS (
    SELECT 'points' AS origin, point_id AS row_id, cluster_no, score, is_outlier AS was_outlier
    FROM judged
    UNION ALL
    SELECT 'point_stream', message_id, cluster_no, score, false FROM {assign_clusters_sql("arrived")}
)
SELECT origin, row_id,
    CASE WHEN NOT was_outlier THEN 'insert' WHEN is_outlier THEN 'update' ELSE 'delete' END
        AS merge_action,
    cluster_no, score, threshold
FROM {flag_outliers_sql("together")} WHERE is_outlier OR was_outlier
"""
