"""End-to-end tests for the batch jobs: outputs, crash recovery and idempotency."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, col, count, from_csv, inline, lit

from strayfinder.cli import main
from strayfinder.jobs import ingest, publishing, scoring, training
from strayfinder.jobs.detect import detect_in_text
from strayfinder.operators.detection import DetectionSettings
from strayfinder.plans import lines_sql, outliers, outliers_sql
from strayfinder.sources.models import load_model, load_models
from strayfinder.sources.store import TableStore
from strayfinder.sources.tables import read_table
from tests import odd_tables
from tests.helpers import assert_same_rows, make_points_df, run_sql, crash_at_commit

# Two square blobs of 25 points, each with one outlier, plus deliberately malformed lines.
CELLS = [
    *product(range(5), repeat=2),
    (20, 2),
    *product(range(96, 101), repeat=2),
    (98, 80),
]
BLOBS = [(100 + 10 * i, j / 2 - 10) for i, j in CELLS]
OUTLIER_LINES = ["(1080.0,30.0)", "(300.0,-9.0)"]
INCOMPLETE_LINES = ["9.0", ",7.0", "8.0,", ""]
UNPARSABLE_LINES = [",1,2", "x,y"]


@pytest.fixture
def text_file(tmp_path):
    path = tmp_path / "points.csv"
    path.write_text(
        "\n".join(
            [*UNPARSABLE_LINES, *INCOMPLETE_LINES, *(f"{x},{y}" for x, y in BLOBS)]
        )
    )
    return str(path)


@pytest.fixture
def point_table(spark, tmp_path):
    make_points_df(spark, BLOBS).write.parquet(str(tmp_path / "points"))
    return str(tmp_path / "points")


def read_sorted_column(store, table, column):
    return sorted(value for (value,) in store.read(table).select(column).collect())


@pytest.mark.parametrize("solver", ["lloyd", "mllib"])
@pytest.mark.parametrize(
    ("detector", "threshold"), [("center", 0.147473), ("pairwise", 3.828535)]
)
def test_detect_finds_outliers_in_two_blobs(
    spark, text_file, output, solver, detector, threshold
):
    settings = DetectionSettings(k=2, solver=solver, detector=detector)
    model = detect_in_text(spark, text_file, output, settings).model
    np.testing.assert_allclose(
        np.sort(model.centers, 0), [(0.026923, 0.02), (0.98, 0.973077)], atol=1e-6
    )
    assert model.thresholds == pytest.approx({0: threshold, 1: threshold}, abs=1e-6)
    assert (
        read_sorted_column(TableStore(spark, output), "outlier_lines", "value")
        == OUTLIER_LINES
    )
    assert (
        read_sorted_column(TableStore(spark, output), "quarantine", "raw_line")
        == UNPARSABLE_LINES
    )


@pytest.mark.usefixtures("spark")
def test_cli_prints_outlier_output_path(text_file, output, capsys):
    for _ in range(2):
        main(["detect", text_file, output, "--k", "2", "--runs", "2"])
    table_paths = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()
    )
    files = Path(table_paths["outlier_lines"]).glob("part-*")
    assert (
        sorted(line for file in files for line in file.read_text().splitlines())
        == OUTLIER_LINES
    )


def test_report_writes_outlier_lines_and_rejects_existing_output(
    spark, text_file, output, capsys
):
    main(["report", text_file, output, "--k", "2", "--preview"])
    stdout = capsys.readouterr().out
    assert stdout.count("|\n") == 21 and stdout.count("distances") == 2
    with pytest.raises(FileExistsError):
        main(["report", text_file, output])
    assert (
        sorted(line for (line,) in spark.read.text(output).collect()) == OUTLIER_LINES
    )
    assert (
        read_sorted_column(
            TableStore(spark, f"{output}/_tables"), "quarantine", "raw_line"
        )
        == UNPARSABLE_LINES
    )


def test_detect_writes_lines_to_custom_directory(spark, text_file, output, tmp_path):
    lines_dir = str(tmp_path / "lines")
    main(
        ["detect", text_file, output, "--k", "2", "--lines-to", lines_dir, "--preview"]
    )
    assert (
        sorted(line for (line,) in spark.read.text(lines_dir).collect())
        == OUTLIER_LINES
    )


def test_parse_failure_publishes_no_tables(spark, text_file, output):
    with pytest.raises(Exception, match="unparsable line: ,1,2"):
        main(["detect", text_file, output, "--fail"])
    assert not TableStore(spark, output).latest().tables


def test_audit_writes_defects_and_line_count(spark, text_file, output):
    main(["audit", text_file, output])
    defects = [(1, ""), (1, "9.0"), (2, ",1,2"), (2, ",7.0"), (3, "8.0,")]
    expected = [(0, None, 58), *((*defect, None) for defect in defects)]
    assert sorted(TableStore(spark, output).read("audit").collect()) == expected


def test_sweep_assigns_every_point_for_each_k(spark, text_file, output):
    main(["sweep", text_file, output, "--ks", "2", "3", "--bins", "2"])
    store = TableStore(spark, output)
    unpivot_expr = "stack(2, 2, cluster_k2, 3, cluster_k3) AS (k, cluster_no)"
    by_cluster = (
        store.read("assignments").selectExpr(unpivot_expr).groupBy("k", "cluster_no")
    )
    cluster_counts = by_cluster.agg(count("*").alias("n"))
    grid_counts = (
        store.read("cluster_grid").groupBy("k", "cluster_no").agg(F.sum("n").alias("n"))
    )
    assert_same_rows(
        cluster_counts, store.read("centers").select("k", "cluster_no", "n")
    )
    assert_same_rows(grid_counts, cluster_counts)
    assert sorted(store.read("point_grid").collect()) == [(0, 0, 26), (1, 1, 26)]


def test_trained_model_supports_scoring_refit_and_warm_start(
    spark, point_table, text_file, tmp_path
):
    catalog, scored_dir, warm_start_dir = (
        str(tmp_path / name) for name in ("catalog", "scored", "warm")
    )
    main(["train", point_table, catalog, "--k", "2"])
    for _ in range(2):
        main(["score", text_file, scored_dir, "--catalog", catalog])
    assert read_sorted_column(TableStore(spark, scored_dir), "flagged", "x") == [
        300.0,
        1080.0,
    ]
    assert read_sorted_column(
        TableStore(spark, scored_dir), "quarantine", "raw_line"
    ) == sorted(INCOMPLETE_LINES + UNPARSABLE_LINES)

    main(["refit", point_table, catalog, "--catalog", catalog, "--save-as", "next"])
    original, refitted = load_models(spark, catalog)
    assert refitted.bounds == original.bounds
    np.testing.assert_allclose(refitted.centers, original.centers)
    with pytest.raises(ValueError, match="needs a baseline"):
        main(["score", text_file, scored_dir, "--catalog", catalog, "--model", "next"])

    with crash_at_commit(after=True):
        main(["detect", text_file, warm_start_dir, "--start-from", catalog])
    main(["detect", text_file, warm_start_dir, "--start-from", catalog])
    assert (
        read_sorted_column(TableStore(spark, warm_start_dir), "outlier_lines", "value")
        == OUTLIER_LINES
    )


def test_deploy_preserves_existing_models_in_plain_catalog(spark, tmp_path):
    catalog = odd_tables.write(tmp_path, odd_tables.catalog())
    before = {
        model.name: (model.k, model.deployed_at)
        for model in load_models(spark, catalog)
    }
    main(["deploy", catalog, catalog, "--model", "k50", "--at", "1970-01-01T00:00:02"])
    after = {
        model.name: (model.k, model.deployed_at)
        for model in load_models(spark, catalog)
    }
    assert after == before | {"k50": (50, 2_000_000)}


def test_training_crash_preserves_previous_model(spark, output):
    points = make_points_df(spark, BLOBS)
    training.train_model(points, output, settings=DetectionSettings(k=2))
    with crash_at_commit():
        training.train_model(
            points.filter("x < 500"), output, settings=DetectionSettings(k=3)
        )
    model = load_model(spark, output)
    assert (model.k, model.bounds.highs) == (2, (1100.0, 40.0))


def test_ingest_is_exactly_once_across_reruns_and_crashes(spark, odd, output):
    lines = read_table(spark, odd, "point_lines")
    store = TableStore(spark, output)
    ingest.ingest_lines(lines.filter("file_id < 9"), output)
    with crash_at_commit():
        ingest.ingest_lines(lines, output)
    assert_same_rows(
        ingest.ingest_lines(lines, output), run_sql(lines_sql.INGEST_POINT_LINES, odd)
    )
    points, rejected = (
        ingest.read_current_rows(store, table) for table in ("points", "quarantine")
    )
    assert_same_rows(
        points.select("file_id", "line_no", "x", "y"),
        run_sql(lines_sql.PARSE_POINTS, odd),
    )
    assert_same_rows(
        rejected.drop("kind"), lines.join(points, ["file_id", "line_no"], "left_anti")
    )


def test_reingesting_file_replaces_its_rows_in_both_tables(spark, odd, output):
    lines = read_table(spark, odd, "point_lines")
    store = TableStore(spark, output)
    main(["ingest", f"{odd}/point_lines.parquet", output])
    corrected = lines.filter("file_id = 0 AND line_no = 1").withColumn(
        "raw_line", lit("1,2")
    )
    ingest.ingest_lines(corrected, output)
    points, rejected = (
        ingest.read_current_rows(store, table) for table in ("points", "quarantine")
    )
    assert [df.filter("file_id = 0").count() for df in (points, rejected)] == [1, 0]
    assert points.count() + rejected.count() == lines.filter("file_id > 0").count() + 1


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda lines: lines.drop("line_no"), "line_no must be bigint but is missing"),
        (
            lambda lines: lines.withColumn("file_id", lit("a")),
            "file_id must be bigint but is string",
        ),
        (
            lambda lines: lines.withColumn("file_id", col("source_id")),
            "file_id must not be null",
        ),
    ],
    ids=["missing", "mistyped", "null"],
)
def test_ingest_rejects_schema_violations(spark, odd, output, spoil, message):
    with pytest.raises(Exception, match=message):
        ingest.ingest_lines(spoil(read_table(spark, odd, "point_lines")), output)
    assert not TableStore(spark, output).latest().tables


def test_backfill_overwrites_only_requested_days(spark, odd, output):
    points = read_table(spark, odd, "points")
    models = load_models(spark, odd)
    main(["backfill", f"{odd}/points.parquet", output, "--catalog", odd])
    before = TableStore(spark, output).read("scores")
    start, middle, end = (
        lit(f"2024-03-{day}T00:00:00Z").cast("timestamp") for day in (21, 22, 23)
    )
    event_time = col("observed_at")
    in_range = ((event_time >= start) & (event_time < end)).eqNullSafe(True)

    renamed_models = [
        replace(model, name="corrected") for model in models if model.name == "main"
    ]
    days = (date(2024, 3, 21), date(2024, 3, 22))
    after = scoring.backfill_scores(
        points.filter(event_time < middle), renamed_models, output, days
    )
    assert_same_rows(after.filter(~in_range), before.filter(~in_range))
    rescored = before.filter(in_range & (event_time < middle)).withColumn(
        "model_name", lit("corrected")
    )
    assert_same_rows(after.filter(in_range), rescored)


def test_clean_routes_each_row_to_exactly_one_table(spark, odd, output):
    for _ in range(2):
        main(["clean", f"{odd}/points.parquet", output, "--catalog", odd])
    store = TableStore(spark, output)
    output_ids = (
        store.read("cleaned")
        .select("point_id")
        .union(store.read("rejected").select("point_id"))
    )
    assert_same_rows(output_ids, read_table(spark, odd, "points").select("point_id"))
    n_outliers = run_sql(outliers_sql.CENTER_DISTANCE_OUTLIERS, odd).num_rows
    assert (
        read_sorted_column(store, "rejected", "reason")
        == ["outlier"] * n_outliers + ["unusable"] * 5
    )


def test_invalid_vectors_are_quarantined_with_defect_type(spark, odd, output):
    publishing.publish_scaled_vectors(
        read_table(spark, odd, "feature_vectors"), 12, output
    )
    defects = read_sorted_column(TableStore(spark, output), "quarantine", "defect")
    assert defects == ["missing"] + ["not_finite"] * 3 + ["wrong_length"] * 3


def test_outliers_are_published_as_coordinates_and_text(spark, odd, output):
    expected = run_sql(outliers_sql.FLATTEN_OUTLIERS, odd)
    publishing.publish_outlier_lists(
        read_table(spark, odd, "points"), load_model(spark, odd), output
    )
    assert_same_rows(TableStore(spark, output).read("coordinates"), expected)
    coordinates = from_csv(btrim("raw_line", lit("()")), "x double, y double")
    assert_same_rows(
        outliers.write_outliers(spark, odd).select(inline(array(coordinates))), expected
    )


def test_merge_is_atomic_and_idempotent(spark, odd, output):
    points = read_table(spark, odd, "points")
    model = load_model(spark, odd)
    store = TableStore(spark, output)
    publishing.merge_outliers(
        points.filter("point_id < 0"), ["point_id"], model, output
    )
    before = store.read("outliers").toArrow()
    with crash_at_commit():
        publishing.merge_outliers(points, ["point_id"], model, output)
    assert_same_rows(store.read("outliers"), before)

    main(["merge", f"{odd}/points.parquet", output, "--catalog", odd])
    changes = publishing.merge_outliers(points, ["point_id"], model, output)
    assert {row.merge_action for row in changes.collect()} == {"update"}
    expected = run_sql(outliers_sql.CENTER_DISTANCE_OUTLIERS, odd)
    assert_same_rows(store.read("outliers").select(*expected.column_names), expected)
