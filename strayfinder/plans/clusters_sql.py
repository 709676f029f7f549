"""DuckDB reference SQL for the queries on the clusters of saved models."""

from strayfinder.plans.inputs_sql import (
    ARRIVED_CTE,
    MAIN_CENTERS_CTE,
    SCORED_CTE,
    SCORED_BY_ALL_MODELS_CTE,
    STORED_CTE,
    assign_clusters_sql,
    threshold,
)

_SWEEP_MODELS_FILTER = "model_name IN ('k5', 'k10', 'k20', 'k50')"

KMEANS_ASSIGN = f"""
WITH {SCORED_CTE}
SELECT point_id, x_norm, y_norm, cluster_no, cx, cy, score FROM scored
"""

ATTACH_CENTERS = f"""
WITH {SCORED_CTE}
SELECT source_id, cluster_no, count(*) AS n, cx, cy FROM scored GROUP BY ALL
"""

CENTER_DISTANCE = f"WITH {SCORED_CTE} SELECT point_id, cluster_no, score FROM scored"

MINMAX_DENORMALIZE = f"""
WITH {SCORED_CTE}
SELECT point_id, x, y, cluster_no,
    (x_max - x_min) * cx + x_min AS center_x, (y_max - y_min) * cy + y_min AS center_y
FROM scored JOIN models USING (model_name)
"""

EUCLIDEAN_DISTANCE = f"""
SELECT point_id, cluster_no, sqrt((x - center_x) ** 2 + (y - center_y) ** 2) AS distance
FROM ({MINMAX_DENORMALIZE})
"""

PREVIEW_ASSIGNED_POINTS = f"""
WITH {SCORED_CTE}
SELECT point_id, x_norm, y_norm, cluster_no FROM scored ORDER BY point_id LIMIT 20
"""

PREVIEW = f"""
WITH {SCORED_CTE}
SELECT cluster_no, cx, cy, count(*) AS n,
    avg(score) AS score_mean, min(score) AS score_min, max(score) AS score_max
FROM scored GROUP BY ALL ORDER BY cluster_no LIMIT 10
"""

SCORE_BY_DEPLOYED_MODEL = f"""
WITH {STORED_CTE},
dated AS (
    SELECT *, (
        SELECT model_name FROM models WHERE deployed_at <= observed_at
        ORDER BY deployed_at DESC, model_name LIMIT 1
    ) AS in_use
    FROM stored
)
SELECT point_id, model_name, cluster_no, score
FROM stored LEFT JOIN {assign_clusters_sql("dated", "model_name = in_use")} USING (point_id)
"""

CLUSTER_MEMBERS = f"""
WITH {SCORED_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_no ORDER BY point_id) - 1 AS place FROM scored
)
SELECT cluster_no, CAST(place // 1000 AS INT) AS chunk_no, cx, cy, CAST(count(*) AS INT) AS n,
    list(struct_pack(point_id, x, y) ORDER BY point_id) AS members
FROM numbered GROUP BY ALL
"""

CLUSTER_SCORE_STATS = f"""
WITH {SCORED_CTE}
SELECT cluster_no, count(*) AS n, avg(score) AS score_mean, stddev_pop(score) AS score_stddev,
    {threshold()} AS threshold
FROM scored GROUP BY cluster_no
"""

CLUSTER_PROFILES = f"""
WITH {SCORED_CTE}, {MAIN_CENTERS_CTE}
SELECT cluster_no, count(x) AS n, count(DISTINCT source_id) AS n_sources,
    min(x) AS x_min, max(x) AS x_max, avg(x) AS x_mean, stddev_pop(x) AS x_stddev,
    min(y) AS y_min, max(y) AS y_max, avg(y) AS y_mean, stddev_pop(y) AS y_stddev
FROM main_centers LEFT JOIN scored USING (cluster_no) GROUP BY cluster_no
"""

CLUSTER_DENSITY_GRID = f"""
WITH {STORED_CTE}
SELECT model_name, cluster_no,
    CAST(least(greatest(floor(x_norm * 20), 0), 19) AS INT) AS x_bin,
    CAST(least(greatest(floor(y_norm * 20), 0), 19) AS INT) AS y_bin,
    count(*) AS n
FROM {assign_clusters_sql("stored", _SWEEP_MODELS_FILTER)} GROUP BY ALL
"""

KMEANS_COST = f"""
WITH {SCORED_BY_ALL_MODELS_CTE},
sizes AS (SELECT model_name, CAST(count(*) AS INT) AS k FROM model_centers GROUP BY model_name)
SELECT model_name, k, count(score) AS n_points, coalesce(sum(score * score), 0) AS cost
FROM sizes LEFT JOIN scored USING (model_name) GROUP BY ALL
"""

CLUSTER_QUALITY = f"""
WITH {SCORED_BY_ALL_MODELS_CTE},
margins AS (
    SELECT model_name,
        avg(coalesce(1 - score / nullif(sqrt(list_sort(squares)[2]), 0), 0)) AS center_silhouette
    FROM scored GROUP BY model_name
),
clusters AS (SELECT model_name, cluster_no, cx, cy, avg(score) AS spread FROM scored GROUP BY ALL),
worst AS (
    SELECT a.model_name, a.cluster_no,
        max((a.spread + b.spread) / sqrt((a.cx - b.cx) ** 2 + (a.cy - b.cy) ** 2)) AS ratio
    FROM clusters a
    LEFT JOIN clusters b ON a.model_name = b.model_name AND a.cluster_no <> b.cluster_no
    GROUP BY ALL
)
SELECT model_name, CAST(count(cluster_no) AS INT) AS n_clusters, center_silhouette,
    avg(ratio) AS davies_bouldin
FROM models LEFT JOIN margins USING (model_name) LEFT JOIN worst USING (model_name) GROUP BY ALL
"""

MODEL_OVERLAP = f"""
WITH {SCORED_CTE},
earlier AS {assign_clusters_sql("stored", "model_name = 'previous'")},
shared AS (
    SELECT earlier.cluster_no AS old_cluster_no, scored.cluster_no AS new_cluster_no, count(*) AS n
    FROM earlier JOIN scored USING (point_id) GROUP BY ALL
)
SELECT *,
    n / sum(n) OVER (PARTITION BY old_cluster_no) AS share_of_old,
    n / sum(n) OVER (PARTITION BY new_cluster_no) AS share_of_new,
    row_number() OVER (PARTITION BY old_cluster_no ORDER BY n DESC, new_cluster_no) = 1
        AS is_best_match
FROM shared
"""

CLUSTER_DRIFT = f"""
WITH {SCORED_CTE}, {ARRIVED_CTE}, {MAIN_CENTERS_CTE},
a AS (
    SELECT cluster_no, count(*) AS n, avg(x_norm) AS u, avg(y_norm) AS v FROM scored GROUP BY ALL
),
b AS (
    SELECT cluster_no, count(*) AS n, avg(x_norm) AS u, avg(y_norm) AS v
    FROM {assign_clusters_sql("arrived")} GROUP BY ALL
)
SELECT cluster_no, coalesce(a.n, 0) AS n_old, coalesce(b.n, 0) AS n_new,
    coalesce(a.n / sum(a.n) OVER (), 0) AS share_old,
    coalesce(b.n / sum(b.n) OVER (), 0) AS share_new,
    sqrt((a.u - b.u) ** 2 + (a.v - b.v) ** 2) AS mean_shift
FROM main_centers LEFT JOIN a USING (cluster_no) LEFT JOIN b USING (cluster_no)
"""
