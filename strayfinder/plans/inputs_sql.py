"""Common table expressions (CTEs) and SQL fragments shared by the reference queries.

They are written for clarity, not for scale: every point is compared with every center.
"""

from __future__ import annotations

STORED_CTE = "stored AS (SELECT * FROM points WHERE isfinite(x) AND isfinite(y))"

ARRIVED_CTE = (
    "arrived AS (SELECT DISTINCT * FROM point_stream WHERE isfinite(x) AND isfinite(y))"
)

CLASSIFIED_CTE = r"""
classified AS (
    SELECT *,
        CASE WHEN isfinite(x) AND isfinite(y) THEN 'point'
             WHEN len(fields) < 2 OR (len(fields) = 2 AND fields[1] = '') THEN 'incomplete'
             ELSE 'unparsable' END AS kind,
        kind = 'point' AND len(string_split(raw_line, ',')) = 2 AS is_strict,
        CASE WHEN NOT contains(raw_line, ',') THEN 1
             WHEN starts_with(raw_line, ',') THEN 2
             WHEN ends_with(raw_line, ',') THEN 3 ELSE 0 END AS defect_case
    FROM (
        SELECT *,
            string_split(rtrim(raw_line, ','), ',') AS fields,
            list_transform(fields[1:2], lambda field:
                CASE WHEN regexp_full_match(
                    field, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                THEN TRY_CAST(trim(field, ' ' || chr(9)) AS DOUBLE) END) AS numbers,
            numbers[1] AS x,
            numbers[2] AS y
        FROM point_lines
    )
),
parsed AS (SELECT file_id, line_no, x, y FROM classified WHERE kind = 'point')"""

CENTER_LIST_EXPR = "list(struct_pack(cluster_no, cx, cy) ORDER BY cluster_no)"


def utc_date_sql(column: str) -> str:
    """Build SQL for a timestamp's UTC date, regardless of the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def threshold(
    over_clause: str = "", score_col: str = "score", n_sigma: str = "4"
) -> str:
    """Build SQL for the outlier threshold of a group, or of the window in ``over_clause``.

    If the maximum score has a z-score of ``n_sigma``, it becomes the threshold, so rounding
    error cannot flag it as an outlier.
    """
    mean, stddev, max_score = (
        f"{agg}({score_col}) {over_clause}" for agg in ("favg", "stddev_pop", "max")
    )
    return f"""CASE WHEN min({score_col}) {over_clause} = {max_score}
            OR round(({max_score} - {mean}) / {stddev} - {n_sigma}, 10) = 0
        THEN {max_score} ELSE {mean} + {n_sigma} * {stddev} END"""


def minmax_scale_sql(source: str) -> str:
    """Build SQL that min-max scales ``source`` using its own bounds."""
    scaled_exprs = (
        f"coalesce(({axis} - min({axis}) OVER ()) / nullif(max({axis}) OVER () - min({axis}) OVER (), 0), 0)"
        f" AS {axis}_norm"
        for axis in "xy"
    )
    return f"(SELECT *, {', '.join(scaled_exprs)} FROM {source})"


def scale_by_model_sql(source: str, model_filter: str = "model_name = 'main'") -> str:
    """Build SQL that scales ``source`` using the bounds of each model matching ``model_filter``."""
    return f"""(
    SELECT p.*, model_name,
        (x - x_min) / (x_max - x_min) AS x_norm, (y - y_min) / (y_max - y_min) AS y_norm
    FROM {source} p JOIN models ON {model_filter})"""


def nearest(source: str) -> str:
    """Build SQL that finds the nearest center in each scaled row's ``centers`` list."""
    return f"""(
    SELECT * EXCLUDE (centers), unnest(centers[list_position(squares, list_min(squares))]),
        sqrt(list_min(squares)) AS score
    FROM (
        SELECT *, list_transform(centers, lambda c:
            (x_norm - c.cx) * (x_norm - c.cx) + (y_norm - c.cy) * (y_norm - c.cy)) AS squares
        FROM {source}))"""


def assign_clusters_sql(source: str, model_filter: str = "model_name = 'main'") -> str:
    """Build SQL that assigns ``source`` rows to clusters for each model matching ``model_filter``."""
    center_lists = f"(SELECT model_name, {CENTER_LIST_EXPR} AS centers FROM model_centers GROUP BY model_name)"
    return nearest(
        f"{scale_by_model_sql(source, model_filter)} JOIN {center_lists} USING (model_name)"
    )


def flag_outliers_sql(source: str, group_keys: str = "cluster_no") -> str:
    """Build SQL that adds the per-group ``threshold`` and an ``is_outlier`` flag to scored rows."""
    return f"""(
    SELECT *, {threshold("OVER w")} AS threshold,
        count(*) OVER w > 17 AND score > threshold AS is_outlier
    FROM {source} WINDOW w AS (PARTITION BY {group_keys}))"""


SCORED_CTE = f"{STORED_CTE}, scored AS {assign_clusters_sql('stored')}"

FLAGGED_CTE = f"{SCORED_CTE}, judged AS {flag_outliers_sql('scored')}"

SCORED_BY_ALL_MODELS_CTE = (
    f"{STORED_CTE}, scored AS {assign_clusters_sql('stored', 'true')}"
)

MAIN_CENTERS_CTE = """
main_centers AS (SELECT cluster_no, cx, cy FROM model_centers WHERE model_name = 'main')"""
