"""Regression tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest

from strayfinder.plans import clusters, distances, fitting, lines, outliers, points

# The JVM does not JIT-compile larger methods, and interpreting them is many times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, typical, capsys):
    def get_plan(query, mode="simple"):
        df = query(spark, typical)
        if mode == "codegen":
            df.collect()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "query",
    [
        lines.parse_points,
        points.minmax_normalize,
        clusters.kmeans_assign,
        outliers.center_distance_outliers,
    ],
)
def test_center_detector_avoids_shuffles_joins_and_python_udfs(explain, query):
    assert not re.search("Exchange|Join|Python|Arrow", explain(query))


def test_scan_uses_column_pruning_and_predicate_pushdown(explain):
    plan = explain(clusters.cluster_score_stats, "formatted")
    assert "ReadSchema: struct<x:double,y:double>" in plan
    assert re.search(r"PushedFilters: .*LessThan\(y,Infinity\)", plan)


def test_filters_do_not_duplicate_parsing_or_nearest_center_search(explain):
    assert explain(lines.parse_points).count("[eE]") == 2
    nodes = explain(outliers.center_distance_outliers).splitlines()
    assert sum("pow(" in node for node in nodes) == 1


@pytest.mark.parametrize(
    "query",
    [
        clusters.kmeans_assign,
        clusters.kmeans_cost,
        clusters.cluster_quality,
        clusters.model_overlap,
    ],
)
def test_nearest_center_search_uses_codegen_within_jit_limit(explain, query):
    plan = explain(query, "codegen")
    assert re.search(r"\*\(\d+\) Project .* AS _squares", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        < MAX_COMPILED_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "query", [outliers.top_scores_per_cluster, outliers.scatter_sample]
)
def test_per_cluster_limit_applies_before_shuffle(explain, query):
    assert re.search("WindowGroupLimit .* Partial", explain(query))


@pytest.mark.parametrize(
    "query",
    [
        clusters.cluster_members,
        outliers.outlier_ranking,
        outliers.outlier_votes,
        distances.pairwise_distance_sum,
        fitting.per_source_outliers,
    ],
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(explain, query):
    assert not re.search("NestedLoop|Cartesian|SinglePartition", explain(query))
