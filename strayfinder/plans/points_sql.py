"""DuckDB reference SQL for the point queries that do not require a model."""

from strayfinder.plans.inputs_sql import STORED_CTE, minmax_scale_sql

_GRID_CELL_CTES = f"""{STORED_CTE},
placed AS (
    SELECT point_id,
        CAST(least(floor(x_norm * 100), 99) AS INT) AS x_bin,
        CAST(least(floor(y_norm * 100), 99) AS INT) AS y_bin
    FROM {minmax_scale_sql("stored")}
)"""

COLUMN_BOUNDS = f"""
WITH {STORED_CTE}
SELECT count(*) AS n_points, (SELECT count(*) FROM points) - count(*) AS n_skipped,
    min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
FROM stored
"""

MINMAX_NORMALIZE = f"WITH {STORED_CTE} SELECT point_id, x_norm, y_norm FROM {minmax_scale_sql('stored')}"

ASSEMBLE_FEATURES = (
    f"SELECT point_id, [x_norm, y_norm] AS features FROM ({MINMAX_NORMALIZE})"
)

VECTOR_NORMALIZE = """
WITH elements AS (
    SELECT vector_id, unnest(features) AS v, generate_subscripts(features, 1) AS place
    FROM feature_vectors
    WHERE len(features) = 12 AND len(list_filter(features, lambda e: isfinite(e))) = 12
),
units AS (
    SELECT *, coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), 0) AS unit
    FROM elements WINDOW w AS (PARTITION BY place)
)
SELECT vector_id, list(unit ORDER BY place) AS scaled FROM units GROUP BY vector_id
"""

POINT_DENSITY_GRID = f"WITH {_GRID_CELL_CTES} SELECT x_bin, y_bin, count(*) AS n FROM placed GROUP BY ALL"

DENSE_REGIONS = f"""
WITH RECURSIVE {_GRID_CELL_CTES},
dense AS (
    SELECT x_bin, y_bin, 100 * x_bin + y_bin AS cell FROM placed GROUP BY ALL
    HAVING count(*) >= 2 AND count(*) * 10000 >= (SELECT count(*) FROM stored)
),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbor FROM dense a JOIN dense b
    ON b.x_bin BETWEEN a.x_bin - 1 AND a.x_bin + 1 AND b.y_bin BETWEEN a.y_bin - 1 AND a.y_bin + 1
),
reached(origin, cell) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING min(neighbor) = cell
    UNION
    SELECT origin, neighbor FROM reached JOIN touching USING (cell)
),
regions AS (SELECT cell, min(origin) AS region_no FROM reached GROUP BY cell)
SELECT point_id, region_no,
    nullif(count(region_no) OVER (PARTITION BY region_no), 0) AS region_size
FROM placed LEFT JOIN regions ON cell = 100 * x_bin + y_bin
"""

REPEATED_POINTS = f"""
WITH {STORED_CTE}
SELECT x, y, count(*) AS n, count(DISTINCT source_id) AS n_sources, min(point_id) AS first_point_id
FROM stored GROUP BY x, y HAVING n > 1
"""
