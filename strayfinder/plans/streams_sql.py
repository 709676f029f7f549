"""DuckDB batch reference SQL for the streaming jobs' output after all input is processed."""

from strayfinder.plans.inputs_sql import (
    ARRIVED_CTE,
    CENTER_LIST_EXPR,
    CLASSIFIED_CTE,
    MAIN_CENTERS_CTE,
    SCORED_CTE,
    assign_clusters_sql,
    scale_by_model_sql,
    nearest,
    threshold,
    utc_date_sql,
)

_MESSAGE_CTES = f"{ARRIVED_CTE}, messages AS {assign_clusters_sql('arrived')}"


def _hour_start(column: str) -> str:
    return f"date_trunc('hour', make_timestamp(epoch_us({column}))) AS hour_start"


STREAM_INGEST_LINES = f"""
WITH {CLASSIFIED_CTE}
SELECT {_hour_start("received_at")},
    count(*) AS n_lines,
    count(*) FILTER (kind = 'point') AS n_points,
    count(*) FILTER (defect_case = 1) AS n_case1,
    count(*) FILTER (defect_case = 2) AS n_case2,
    count(*) FILTER (defect_case = 3) AS n_case3
FROM classified GROUP BY hour_start
"""

STREAM_RUNNING_BOUNDS = f"""
WITH {ARRIVED_CTE}
SELECT source_id, count(*) AS n, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max,
    count(*) FILTER (x < m.x_min OR x > m.x_max OR y < m.y_min OR y > m.y_max) AS n_outside
FROM arrived JOIN models m ON model_name = 'main' GROUP BY source_id
"""

STREAM_CLUSTER_WINDOWS = f"""
WITH {_MESSAGE_CTES}
SELECT {_hour_start("observed_at")}, cluster_no,
    count(*) AS n, avg(score) AS score_mean, max(score) AS score_max
FROM messages WHERE epoch_us(arrived_at) - epoch_us(observed_at) <= 7200000000 GROUP BY ALL
"""

STREAM_CLUSTER_STATS_UPSERT = f"""
WITH {SCORED_CTE}, {_MESSAGE_CTES}
SELECT cluster_no, count(*) AS n, count(message_id) AS n_streamed,
    avg(score) AS score_mean, stddev_pop(score) AS score_stddev, {threshold()} AS threshold
FROM (
    SELECT cluster_no, score, message_id FROM messages
    UNION ALL
    SELECT cluster_no, score, NULL FROM scored
)
GROUP BY cluster_no
"""

STREAM_OUTLIER_ALERTS = f"""
WITH {SCORED_CTE}, {_MESSAGE_CTES},
baseline AS (SELECT cluster_no, {threshold()} AS threshold FROM scored GROUP BY cluster_no)
SELECT message_id, source_id, make_timestamp(epoch_us(observed_at)) AS observed_at,
    x, y, cluster_no, score, threshold
FROM messages LEFT JOIN baseline USING (cluster_no) WHERE score > threshold OR threshold IS NULL
"""

STREAM_OUTLIER_BURSTS = f"""
WITH spaced AS (
    SELECT *, observed_at - lag(observed_at) OVER w > INTERVAL 30 MINUTE AS is_new
    FROM ({STREAM_OUTLIER_ALERTS}) WHERE source_id IS NOT NULL AND observed_at IS NOT NULL
    WINDOW w AS (PARTITION BY source_id ORDER BY observed_at)
),
numbered AS (
    SELECT *,
        count(*) FILTER (is_new) OVER (PARTITION BY source_id ORDER BY observed_at) AS burst_no
    FROM spaced
)
SELECT source_id, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS n_alerts, max(score) AS max_score
FROM numbered GROUP BY source_id, burst_no
"""

STREAM_ADAPTIVE_OUTLIERS = f"""
WITH {_MESSAGE_CTES},
dated AS (SELECT message_id, cluster_no, score, {utc_date_sql("arrived_at")} AS day FROM messages),
limits AS (
    SELECT today.*, count(*) AS n_history, {threshold()} AS threshold
    FROM (SELECT DISTINCT cluster_no, day FROM dated) today
    JOIN dated past ON past.cluster_no = today.cluster_no AND past.day < today.day
    GROUP BY ALL
)
SELECT message_id, cluster_no, score, n_history, threshold
FROM dated JOIN limits USING (cluster_no, day) WHERE n_history >= 18 AND score > threshold
"""

STREAM_KMEANS = f"""
WITH RECURSIVE {ARRIVED_CTE}, {MAIN_CENTERS_CTE},
scaled AS MATERIALIZED (
    SELECT x_norm, y_norm, dense_rank() OVER (ORDER BY {utc_date_sql("arrived_at")}) AS day_no
    FROM {scale_by_model_sql("arrived")}
),
days AS (
    SELECT 1::BIGINT AS day_no, *, 0::DOUBLE AS weight FROM main_centers
    UNION ALL (
        WITH standing AS (SELECT day_no, {CENTER_LIST_EXPR} AS centers FROM days GROUP BY day_no),
        pulls AS (
            SELECT cluster_no, count(*) AS m, sum(x_norm) AS sx, sum(y_norm) AS sy
            FROM {nearest("scaled JOIN standing USING (day_no)")} GROUP BY cluster_no
        )
        SELECT day_no + 1, cluster_no,
            coalesce((weight / 2 * cx + sx) / (weight / 2 + m), cx),
            coalesce((weight / 2 * cy + sy) / (weight / 2 + m), cy),
            weight / 2 + coalesce(m, 0)
        FROM days LEFT JOIN pulls USING (cluster_no) WHERE day_no IN (SELECT day_no FROM scaled)
    )
)
SELECT cluster_no, cx, cy, weight FROM days QUALIFY day_no = max(day_no) OVER ()
"""
