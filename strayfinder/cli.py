"""CLI with one subcommand per job. The master and resources come from the Spark configuration."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from strayfinder.jobs import (
    audit,
    detect,
    ingest,
    publishing,
    report,
    scoring,
    sweep,
    training,
)
from strayfinder.model import SWEEP_KS
from strayfinder.operators.detection import DETECTORS, DetectionSettings
from strayfinder.operators.kmeans import SOLVERS
from strayfinder.operators.scaling import filter_finite_points
from strayfinder.sources.models import load_model, load_models
from strayfinder.sources.store import TableStore
from strayfinder.sources.text import read_lines, write_outliers
from strayfinder.streaming import alerts, learning, monitoring
from strayfinder.streaming.feed import FileStreamSource, await_all
from strayfinder.streaming.ingest import start_line_ingest

Command = Callable[[SparkSession, Namespace], None]

# Streaming jobs, grouped by whether they need only a model or also its thresholds.
_MODEL_STREAM_JOBS = {
    "bounds": monitoring.start_running_bounds,
    "windows": monitoring.start_cluster_windows,
    "adaptive": alerts.start_adaptive_alerts,
    "kmeans": learning.start_streaming_kmeans,
}
_THRESHOLD_STREAM_JOBS = {"alerts": alerts.start_alerts, "bursts": alerts.start_bursts}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the paths of its output tables."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"strayfinder {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    args.run(spark, args)
    version = TableStore(spark, args.output).latest()
    for table in sorted(name for name in version.tables if "/" not in name):
        print(f"{table}: {' '.join(version.paths(table)) or 'no rows'}")


def _detect(spark: SparkSession, args: Namespace) -> None:
    """Detect outliers in text files of x,y lines."""
    initial_model = (
        load_model(spark, args.start_from, args.model) if args.start_from else None
    )
    detection = detect.detect_in_text(
        spark,
        args.input,
        args.output,
        _settings_from_args(args),
        args.fail,
        initial_model,
    )
    if args.lines_to:
        write_outliers(detection.outliers, args.lines_to)
    if args.preview:
        report.OutlierReport(
            TableStore(spark, args.output).read("points"), detection
        ).show()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Detect outliers in text files of x,y lines and write them as text to a new directory."""
    outlier_report = report.report_outliers(
        spark, args.input, args.output, _settings_from_args(args), args.fail
    )
    if args.preview:
        outlier_report.show()


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Report the malformed lines and total line count of text files."""
    audit.audit_text(spark, args.input, args.output)


def _sweep(spark: SparkSession, args: Namespace) -> None:
    """Fit k-means to text files for several values of k and write data for plotting."""
    sweep.run_k_sweep(
        spark, args.input, args.output, args.ks, _settings_from_args(args), args.bins
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a Parquet table of raw lines into the points and quarantine tables."""
    ingest.ingest_lines(spark.read.parquet(args.input), args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a Parquet table of points and save it to the output catalog."""
    training.train_model(
        spark.read.parquet(args.input),
        args.output,
        args.model,
        _settings_from_args(args),
    )


def _refit(spark: SparkSession, args: Namespace) -> None:
    """Refit a saved model's centers on a Parquet table of points and save to the output catalog."""
    model = load_model(spark, args.catalog, args.model)
    training.refit_model(
        spark.read.parquet(args.input), model, args.output, args.save_as
    )


def _deploy(spark: SparkSession, args: Namespace) -> None:
    """Deploy a model to the same or another catalog, effective from a given time."""
    model = load_model(spark, args.input, args.model)
    training.deploy_model(spark, model, args.output, args.at or datetime.now(UTC))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the lines of text files with a saved model."""
    lines_df = read_lines(spark, args.input)
    scoring.score_lines(
        lines_df, args.catalog, args.model, args.output, _read_baseline(spark, args)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Score each point in a Parquet table with the model deployed at its observation time."""
    models = load_models(spark, args.catalog)
    scoring.backfill_scores(
        spark.read.parquet(args.input), models, args.output, args.days
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Remove outliers from a Parquet table of points, then rescale and publish it."""
    model = load_model(spark, args.catalog, args.model)
    publishing.publish_clean_points(spark.read.parquet(args.input), model, args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Detect outliers in a Parquet table of points and merge them into the outlier table."""
    model = load_model(spark, args.catalog, args.model)
    publishing.merge_outliers(
        spark.read.parquet(args.input), args.keys, model, args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    source = FileStreamSource(args.input, args.interval, args.max_files)
    output_path = args.output
    baseline = _read_baseline(spark, args)
    if args.job == "ingest":
        queries = [start_line_ingest(spark, source, output_path)]
    elif args.catalog is None:
        raise SystemExit(f"the {args.job} job needs --catalog")
    elif args.job in _THRESHOLD_STREAM_JOBS:
        model = scoring.load_calibrated_model(spark, args.catalog, args.model, baseline)
        queries = [_THRESHOLD_STREAM_JOBS[args.job](spark, source, output_path, model)]
    else:
        model = load_model(spark, args.catalog, args.model)
        if args.job in _MODEL_STREAM_JOBS:
            queries = [_MODEL_STREAM_JOBS[args.job](spark, source, output_path, model)]
        elif args.job == "stats":
            queries = [
                monitoring.start_cluster_stats(
                    spark, source, output_path, model, baseline
                )
            ]
        elif baseline is None:
            raise SystemExit("the refit job needs --baseline")
        else:
            catalog_path = f"{output_path}/catalog"
            learning.seed_catalog(catalog_path, model, baseline)
            queries = [
                learning.start_versioned_scorer(
                    spark, source, output_path, catalog_path
                ),
                learning.start_drift_trainer(spark, source, catalog_path),
            ]
    await_all(queries)


def _settings_from_args(args: Namespace) -> DetectionSettings:
    field_names = {field.name for field in fields(DetectionSettings)}
    return DetectionSettings(
        **{name: value for name, value in vars(args).items() if name in field_names}
    )


def _read_baseline(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        filter_finite_points(spark.read.parquet(args.baseline))
        if args.baseline
        else None
    )


_OPTIONS = {
    "--k": {"type": int, "default": DetectionSettings.k, "help": "number of clusters"},
    "--ks": {
        "type": int,
        "nargs": "+",
        "default": SWEEP_KS,
        "help": "numbers of clusters",
    },
    "--max-iter": {
        "type": int,
        "default": DetectionSettings.max_iter,
        "help": "most k-means iterations",
    },
    "--runs": {
        "type": int,
        "default": DetectionSettings.runs,
        "help": "fits to choose the cheapest from",
    },
    "--seed": {
        "type": int,
        "default": DetectionSettings.seed,
        "help": "seed of the random starts",
    },
    "--solver": {
        "choices": SOLVERS,
        "default": DetectionSettings.solver,
        "help": "k-means implementation",
    },
    "--detector": {
        "choices": DETECTORS,
        "default": DetectionSettings.detector,
        "help": "what to score",
    },
    "--n-sigma": {
        "type": float,
        "default": DetectionSettings.n_sigma,
        "help": "threshold multiplier",
    },
    "--bins": {"type": int, "default": 100, "help": "grid cells per axis"},
    "--fail": {"action": "store_true", "help": "stop at an unparsable line"},
    "--start-from": {
        "metavar": "CATALOG",
        "help": "start the fit at the centres of --model",
    },
    "--catalog": {"help": "folder of saved models"},
    "--model": {"default": "main", "help": "name of the model"},
    "--save-as": {"required": True, "help": "name of the new model"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "when the model goes into use; default now",
    },
    "--baseline": {"help": "Parquet table of points to learn thresholds from"},
    "--days": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first and last UTC day to replace",
    },
    "--keys": {
        "nargs": "+",
        "default": ["point_id"],
        "help": "columns that identify a point",
    },
    "--job": {
        "required": True,
        "choices": [
            "ingest",
            *_MODEL_STREAM_JOBS,
            *_THRESHOLD_STREAM_JOBS,
            "stats",
            "refit",
        ],
    },
    "--interval": {
        "help": "keep running, with a micro-batch this often, such as '1 minute'"
    },
    "--max-files": {"type": int, "help": "most files in a micro-batch"},
    "--lines-to": {
        "metavar": "FOLDER",
        "help": "also write the (x,y) lines into this new folder",
    },
    "--preview": {
        "action": "store_true",
        "help": "show some points and clusters of the fit",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "strayfinder", description="Find outliers by clustering, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *options: str, needs_catalog: bool = False
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="file, folder or glob to read")
        subparser.add_argument("output", help="folder that keeps the job's tables")
        if needs_catalog:
            subparser.add_argument("--catalog", required=True, **_OPTIONS["--catalog"])
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)

    solver_options = ["--max-iter", "--seed", "--solver"]
    fit_options = ["--k", "--runs", "--n-sigma", "--model", *solver_options]
    stream_options = ["--interval", "--max-files"]
    output_options = ["--lines-to", "--preview"]
    add_command(
        "detect",
        _detect,
        *fit_options,
        "--detector",
        "--fail",
        "--start-from",
        *output_options,
    )
    add_command(
        "report",
        _report,
        "--k",
        "--runs",
        "--n-sigma",
        *solver_options,
        "--fail",
        "--preview",
    )
    add_command("audit", _audit)
    add_command("sweep", _sweep, "--ks", "--bins", *solver_options)
    add_command("ingest", _ingest)
    add_command("train", _train, *fit_options)
    add_command("refit", _refit, "--model", "--save-as", needs_catalog=True)
    add_command("deploy", _deploy, "--model", "--at")
    add_command("score", _score, "--model", "--baseline", needs_catalog=True)
    add_command("backfill", _backfill, "--days", needs_catalog=True)
    add_command("clean", _clean, "--model", needs_catalog=True)
    add_command("merge", _merge, "--model", "--keys", needs_catalog=True)
    add_command(
        "stream",
        _stream,
        "--job",
        "--catalog",
        "--model",
        "--baseline",
        *stream_options,
    )
    return parser
