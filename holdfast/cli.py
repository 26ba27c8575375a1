"""Command-line interface. Jobs share one root directory containing the data layers, reports, models and ledger."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import (
    comparison,
    correlations,
    medallion,
    monitoring,
    scoring,
    segments,
    serving,
    study,
    training,
    tuning,
    worklist,
)
from holdfast.plans.bronze import read_bronze
from holdfast.plans.explain import store_contributions
from holdfast.plans.exploration import write_exploration_report
from holdfast.schema import KEY
from holdfast.session import start_session
from holdfast.sources import model_store
from holdfast.sources.deliveries import records_of_folder
from holdfast.sources.storage import create_local_df, stored
from holdfast.sources.tables import SCHEMAS
from holdfast.streaming.bronze import load_folder

# Maps each model to its training job and the default settings that `--settings` overrides.
TRAINERS = {
    "churn-logistic": (training.train_churn_logistic, None),
    "churn-boosted": (training.train_churn_boosted, training.DEFAULT_BOOSTING),
    "churn-reduced": (training.train_churn_reduced, training.REDUCED_BOOSTING),
    "churn-forest": (training.train_churn_forest, training.SELECTED_FOREST),
    "value-linear": (training.train_value_linear, None),
    "value-boosted": (training.train_value_boosted, training.DEFAULT_BOOSTING),
}
TUNERS = {
    "churn-boosted": tuning.tune_churn_boosted,
    "churn-forest": tuning.tune_churn_forest,
    "value-boosted": tuning.tune_value_boosted,
}
_METRICS_SCHEMA = "metric string, value string"


def _get_provided_options(
    options: argparse.Namespace, *names: str
) -> dict[str, object]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build bronze from LANDING/<feed>/*.csv, then silver and gold. Use --layer to build a single layer."""
    if options.layer in (None, "bronze") and not options.landing:
        raise SystemExit("bronze needs --landing")
    layers = {
        "bronze": lambda root: medallion.run_bronze(
            records_of_folder(spark, options.landing), root, append=options.append
        ),
        "silver": partial(medallion.run_silver, spark),
        "gold": partial(medallion.run_gold, spark),
    }
    counts = [
        count
        for name, run in layers.items()
        if options.layer in (None, name)
        for count in run(options.root)
    ]
    return create_local_df(
        spark, counts, "layer string, table_name string, produced bigint, stored bigint"
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream new files from LANDING into bronze, appending each file once."""
    load_folder(
        spark, options.landing, options.root, every=options.every
    ).awaitTermination()


def explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the exploration chart data for the bronze layer."""
    return write_exploration_report(
        read_bronze(spark, options.root, "accounts"),
        f"{options.root}/reports/exploration",
    )


def correlate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the correlation reports for the gold layer."""
    gold_df = medallion.read_gold(spark, options.root)
    return correlations.write_correlation_report(
        gold_df, f"{options.root}/reports/correlations"
    )


def train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train, evaluate and save a model."""
    job, settings = TRAINERS[options.model]
    job_kwargs = _get_provided_options(options, "threshold", "features", "settings")
    if unsupported_flags := [
        f"--{name}" for name in job_kwargs if name not in signature(job).parameters
    ]:
        raise SystemExit(f"{options.model} takes no {', '.join(unsupported_flags)}")
    if "settings" in job_kwargs:
        job_kwargs["settings"] = replace(settings, **options.settings)
    result = job(
        medallion.read_gold(spark, options.root),
        None if options.no_save else options.root,
        **job_kwargs,
    )
    if options.no_save:
        return create_local_df(
            spark,
            [(name, str(value)) for name, value in result.metrics.items()],
            _METRICS_SCHEMA,
        )
    return (
        store_contributions(result).orderBy("rank")
        if options.explain
        else result.predictions
    )


def compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train all six models without saving them, and compare them on the TEST split."""
    return comparison.compare_models(medallion.read_gold(spark, options.root))


def segment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare per-segment churn models with the global model and write the results to ROOT/reports/segments."""
    gold_df = medallion.read_gold(spark, options.root)
    report_dir = f"{options.root}/reports/segments"
    predictions_df = stored(
        segments.predict_by_segment(
            gold_df, **_get_provided_options(options, "columns")
        ),
        f"{report_dir}/predictions",
    )
    return stored(
        segments.build_segment_report(predictions_df), f"{report_dir}/report"
    ).orderBy(*segments.SEGMENT_KEYS, "model")


def tune(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune a model's hyperparameters and save the best model."""
    gold_df = medallion.read_gold(spark, options.root)
    return TUNERS[options.model](
        gold_df, options.root, **_get_provided_options(options, "trials", "objective")
    ).trials


def score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score all gold accounts with the latest saved final models and write the results to ROOT/scores."""
    churn_slot = model_store.find_latest_slot(
        spark, options.root, "classification", "final", options.churn_model
    )
    value_slot = model_store.find_latest_slot(
        spark, options.root, "regression", "final"
    )
    models = (model_store.load_model(spark, slot) for slot in (churn_slot, value_slot))
    threshold = model_store.read_metadata(spark, churn_slot)["threshold"]
    scored_df = scoring.with_scores(
        medallion.read_gold(spark, options.root), *models, threshold
    )
    return stored(
        scored_df.select(KEY, *worklist.SCORE_COLUMNS), f"{options.root}/scores"
    )


def answer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a Parquet table of prediction requests with the latest saved final models and write to ROOT/answers."""
    requests_df = spark.read.schema(SCHEMAS["score_requests"]).parquet(options.requests)
    return stored(
        serving.answer_from_store(requests_df, options.root, options.churn_model),
        f"{options.root}/answers",
    )


def monitor(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report drift between the populations in a Parquet table of requests and the latest saved training extract."""
    requests_df = spark.read.schema(SCHEMAS["drift_requests"]).parquet(options.requests)
    return monitoring.process_drift_requests_from_store(requests_df, options.root)


def drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare two CSV files column by column, largest drift first."""
    return monitoring.compare_csv_files(
        spark,
        options.baseline,
        options.current,
        options.columns,
        multi_line=options.multi_line,
    ).orderBy("rank")


def run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the full study: ingest, explore, correlate, tune, train, explain and compare."""
    return study.run_study(
        records_of_folder(spark, options.landing),
        options.root,
        **_get_provided_options(options, "trials"),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    subparser = add_command("ingest", ingest, "root")
    subparser.add_argument("--landing")
    subparser.add_argument("--layer", choices=["bronze", "silver", "gold"])
    subparser.add_argument(
        "--append", action="store_true", help="add to bronze instead of replacing it"
    )
    subparser = add_command("watch", watch, "root")
    subparser.add_argument("--landing", required=True)
    subparser.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop when nothing is left",
    )
    add_command("explore", explore, "root")
    add_command("correlate", correlate, "root")
    subparser = add_command("train", train, "root")
    subparser.add_argument("model", choices=TRAINERS)
    subparser.add_argument("--threshold", type=float, help="for churn models")
    subparser.add_argument("--features", nargs="+", help="for value models")
    subparser.add_argument(
        "--settings", type=json.loads, help='for tree models, such as {"trees": 200}'
    )
    save_group = subparser.add_mutually_exclusive_group()
    save_group.add_argument(
        "--explain",
        action="store_true",
        help="also store the Shapley contributions on TEST",
    )
    save_group.add_argument(
        "--no-save", action="store_true", help="only show the metrics on TEST"
    )
    subparser = add_command("tune", tune, "root")
    subparser.add_argument("model", choices=TUNERS)
    subparser.add_argument("--trials", type=int)
    subparser.add_argument(
        "--objective", help="f1, f2 or constrained_recall; r2, mae, rmse or mape"
    )
    add_command("score", score, "root").add_argument(
        "--churn-model", default="reduced", help="reduced, boosted or forest"
    )
    add_command("compare", compare, "root")
    add_command("segment", segment, "root").add_argument(
        "--columns", nargs="+", help="the columns that define segments"
    )
    subparser = add_command("answer", answer, "root", "requests")
    subparser.add_argument(
        "--churn-model", default="reduced", help="reduced or boosted"
    )
    add_command("monitor", monitor, "root", "requests")
    subparser = add_command("drift", drift, "baseline", "current")
    subparser.add_argument("--columns", nargs="+")
    subparser.add_argument(
        "--multi-line", action="store_true", help="fields may hold line breaks"
    )
    subparser = add_command("study", run_study, "root")
    subparser.add_argument("--landing", required=True)
    subparser.add_argument("--trials", type=int)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    if (result_df := options.job(spark or start_session(), options)) is not None:
        result_df.show(40, truncate=False)
