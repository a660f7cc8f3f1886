"""Command-line interface: one subcommand per job, with input and output paths as arguments."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spindlecast.operators.examples import SelectionConfig
from spindlecast.operators.svm import COST
from spindlecast.plans import (
    attributes,
    audits,
    backtest,
    forecast,
    holdout,
    ingest,
    training,
)
from spindlecast.plans.monitoring import Monitor
from spindlecast.plans.promotion import promote_classifiers
from spindlecast.plans.refresh import ReadingStore
from spindlecast.plans.tuning import tune_and_forecast
from spindlecast.schema import (
    ERROR_FEATURES,
    FLEET,
    GROUP_KEYS,
    HOLDOUT_FEATURES,
    MESSAGE_TYPES,
    to_ddl,
)
from spindlecast.session import build_session
from spindlecast.sources.csv_folder import (
    read_folder_lines,
    read_csv_folder,
    split_off_headers,
)
from spindlecast.streaming.alerts import FailureAlerts
from spindlecast.streaming.daily_counts import DetectionCounts, TrailingWindowCounts
from spindlecast.streaming.drives import DriveOutcomes, ReadingDeltas, TrainingExamples
from spindlecast.streaming.ingest import CsvIngest, FeedUpsert
from spindlecast.streaming.retraining import DailyRetraining

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_TRAINERS = {
    "model": training.fit_by_model,
    "day": training.fit_by_day,
    "fleet": training.fit_pooled,
}
_AUDITS = {
    "quality": audits.reading_quality,
    "profile": audits.profile_attributes,
    "quantiles": audits.attribute_quantiles,
    "ranking": attributes.rank_attributes,
    "drift": attributes.measure_drift,
}
_REPORTS = {
    "scores": Monitor.score,
    "rates": Monitor.rates_by_model,
    "thresholds": Monitor.threshold_curve,
    "drives": Monitor.drive_detection,
    "lead-times": Monitor.lead_times,
}
_PLAIN_STREAMS = {
    "csv": CsvIngest,
    "feed": FeedUpsert,
    "outcomes": DriveOutcomes,
    "deltas": ReadingDeltas,
    "examples": TrainingExamples,
    "window-counts": TrailingWindowCounts,
}
_SCORING_STREAMS = {"alerts": FailureAlerts, "detections": DetectionCounts}


def _load_readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.parquet or args.input.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(args.input)
    if "features" in args:
        return read_csv_folder(spark, args.input, args.features)
    return read_csv_folder(spark, args.input)


def _run_holdout(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings = _load_readings(spark, args)
    selection = SelectionConfig(args.train_share, seed=args.seed)
    if args.linear:
        return holdout.evaluate_linear(readings, args.features, selection).summary()
    catalog = spark.read.parquet(args.catalog) if args.catalog else None
    options = args.standardized, args.cost, args.gamma, args.group_by, catalog
    return holdout.evaluate_holdout(
        readings, args.features, selection, *options
    ).summary()


def _build_experiment(args: argparse.Namespace) -> backtest.Experiment:
    setting = backtest.Setting(
        args.window_days, args.horizon_days, args.keep_pct, args.cost, args.gamma
    )
    return backtest.Experiment(
        args.features, setting, GROUP_KEYS[args.group_by], args.standardized
    )


def _run_backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings = _load_readings(spark, args)
    experiment = _build_experiment(args)
    if args.classifiers:
        if experiment.by or experiment.standardized:
            raise SystemExit(
                "saved classifiers are replayed unscaled and for the whole fleet"
            )
        classifiers = spark.read.parquet(args.classifiers)
        setting = experiment.setting
        daily_counts = backtest.export_replay(
            readings, classifiers, args.counts, args.features, setting
        )
    else:
        daily_counts = backtest.export_backtest(
            readings, args.counts, experiment, args.progress
        )
    return daily_counts.sort("as_of")


def _run_backtest_update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings = _load_readings(spark, args)
    experiment = _build_experiment(args)
    return backtest.update_backtest(readings, args.table, experiment, args.since).sort(
        "as_of"
    )


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings = _load_readings(spark, args)
    learner = forecast.Learner(GROUP_KEYS[args.group_by], args.cost, args.gamma)
    return forecast.run_daily_forecast(
        readings, args.table, args.day, args.features, learner
    )


def _run_tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    param_grid = args.group_by, args.costs, args.inverse_gammas
    return tune_and_forecast(
        _load_readings(spark, args), args.table, args.features, *param_grid
    )


def _run_promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    classifiers = spark.read.parquet(args.classifiers)
    return promote_classifiers(
        _load_readings(spark, args), classifiers, args.table, args.features
    )


def _features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = args.folder, args.table, args.quarantine
    return ingest.build_features_with_inferred_schema(spark, *paths, args.features)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _TRAINERS[args.per](
        _load_readings(spark, args), args.classifiers, args.features
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    monitor = Monitor(spark.read.parquet(args.classifiers), args.features)
    return _REPORTS[args.report](monitor, _load_readings(spark, args))


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _AUDITS[args.report](_load_readings(spark, args))


def _run_csv_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    csv = split_off_headers(read_folder_lines(spark.read, args.folder))
    return ingest.infer_schema(csv) if args.schema else ingest.audit_files(csv)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest.ingest_csv_folder(spark, args.folder, args.table, args.quarantine)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = ReadingStore(spark, args.table)
    if args.start_from:
        store.build(spark.read.parquet(args.start_from))
    store.merge(spark.read.parquet(args.feed), args.quarantine)
    return store.read()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job in _PLAIN_STREAMS:
        job = _PLAIN_STREAMS[args.job](spark, args.folder)
    elif not args.using:
        raise SystemExit(f"the {args.job} stream needs --using")
    elif args.job in _SCORING_STREAMS:
        monitor = Monitor(spark.read.parquet(args.using))
        job = _SCORING_STREAMS[args.job](spark, args.folder, monitor)
    else:
        job = DailyRetraining(spark, args.folder, spark.read.parquet(args.using))

    if isinstance(job, CsvIngest):
        stream = read_folder_lines(spark.readStream, args.inbox)
    else:
        stream = spark.readStream.schema(to_ddl(MESSAGE_TYPES)).parquet(args.inbox)
    if args.every:
        job.writer(stream).trigger(processingTime=args.every).start().awaitTermination()
    else:
        job.catch_up(stream)
    return job.result()


def _parse_feature(text: str) -> int | str:
    return int(text) if text.isdigit() else text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spindlecast", description="Predict hard-drive failures."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        sub.set_defaults(run=handler)
        return sub

    def add_features_arg(sub: argparse.ArgumentParser, features: Sequence[str]) -> None:
        help_text = "column names or attribute numbers"
        sub.add_argument(
            "--features",
            nargs="+",
            type=_parse_feature,
            default=features,
            help=help_text,
        )

    def add_input_args(
        sub: argparse.ArgumentParser, features: Sequence[str] = ()
    ) -> None:
        sub.add_argument(
            "input", help="a folder of daily CSV files, or a *.parquet table"
        )
        sub.add_argument(
            "--parquet", action="store_true", help="read Parquet whatever the name"
        )
        if features:
            add_features_arg(sub, features)

    def add_learner_args(sub: argparse.ArgumentParser, **group_by_kwargs) -> None:
        sub.add_argument(
            "--group-by", help="what gets a classifier of its own", **group_by_kwargs
        )
        sub.add_argument("--cost", type=float, default=COST)
        sub.add_argument("--gamma", type=float, help="default: 1 / number of features")

    def add_experiment_args(sub: argparse.ArgumentParser) -> None:
        add_input_args(sub, ERROR_FEATURES)
        add_learner_args(sub, choices=GROUP_KEYS, default=FLEET)
        sub.add_argument(
            "--standardized", action="store_true", help="scale by each training week"
        )
        sub.add_argument(
            "--window-days", type=int, default=backtest.Setting.window_days
        )
        sub.add_argument(
            "--horizon-days", type=int, default=backtest.Setting.horizon_days
        )
        sub.add_argument("--keep-pct", type=int, default=backtest.Setting.keep_pct)

    sub = add_command(
        "holdout",
        _run_holdout,
        "train on some drives and count detections on the others",
    )
    add_input_args(sub, HOLDOUT_FEATURES)
    sub.add_argument(
        "--linear", action="store_true", help="one linear classifier for the fleet"
    )
    sub.add_argument(
        "--standardized", action="store_true", help="scale features within each group"
    )
    add_learner_args(sub, default="model", metavar="{model,fleet,COLUMN}")
    sub.add_argument(
        "--catalog", metavar="PATH", help="the models, with the COLUMN to group by"
    )
    sub.add_argument("--train-share", type=float, default=SelectionConfig.train_share)
    sub.add_argument("--seed", type=int, default=SelectionConfig.seed)

    sub = add_command(
        "backtest",
        _run_backtest,
        "retrain and score day by day, and write daily counts",
    )
    add_experiment_args(sub)
    sub.add_argument(
        "counts", help="folder for the daily counts file, replaced as a whole"
    )
    mode = sub.add_mutually_exclusive_group()
    mode.add_argument(
        "--progress", metavar="PATH", help="keep finished days here, to resume from"
    )
    mode.add_argument(
        "--classifiers", metavar="PATH", help="replay these instead of training"
    )

    sub = add_command(
        "update-backtest",
        _run_backtest_update,
        "redo the stored days whose data changed",
    )
    add_experiment_args(sub)
    sub.add_argument(
        "table", help="table of finished days, which is started if it is missing"
    )
    sub.add_argument(
        "--since", type=date.fromisoformat, default=date.min, help="first date changed"
    )

    sub = add_command(
        "forecast", _run_forecast, "list which of one day's drives are expected to fail"
    )
    add_input_args(sub, ERROR_FEATURES)
    sub.add_argument(
        "table", help="table of forecasts, in which only this day is replaced"
    )
    sub.add_argument("--day", type=date.fromisoformat, help="default: the latest")
    add_learner_args(sub, choices=GROUP_KEYS, default=FLEET)

    sub = add_command(
        "tune",
        _run_tune,
        "forecast the latest day with the settings that did best before",
    )
    add_input_args(sub, ERROR_FEATURES)
    sub.add_argument("table", help="table for the forecast, replaced as a whole")
    sub.add_argument(
        "--group-by", nargs="+", choices=GROUP_KEYS, default=list(GROUP_KEYS)
    )
    sub.add_argument("--costs", nargs="+", type=float, default=[1.0, 10.0, 100.0])
    sub.add_argument("--inverse-gammas", nargs="+", type=float, default=[12.0, 120.0])

    sub = add_command(
        "promote",
        _run_promote,
        "retrain per-model classifiers and keep those that improve",
    )
    add_input_args(sub, ERROR_FEATURES)
    sub.add_argument("classifiers", help="the classifiers in use")
    sub.add_argument("table", help="table for the refreshed ones, replaced as a whole")

    sub = add_command("train", _run_train, "fit and save Gaussian-kernel classifiers")
    add_input_args(sub, ERROR_FEATURES)
    sub.add_argument("classifiers", help="table to save them in, replaced as a whole")
    sub.add_argument("--per", choices=["model", "day", "fleet"], default="model")

    sub = add_command(
        "monitor", _monitor, "report how saved per-model classifiers do on a history"
    )
    add_input_args(sub, ERROR_FEATURES)
    sub.add_argument("classifiers")
    sub.add_argument("--report", choices=_REPORTS, default="rates")

    sub = add_command("audit", _run_audit, "describe the readings and their flaws")
    add_input_args(sub)
    sub.add_argument("--report", choices=_AUDITS, default="quality")

    sub = add_command(
        "check-csv", _run_csv_check, "find header drift and broken lines in CSV files"
    )
    sub.add_argument("folder")
    sub.add_argument(
        "--schema", action="store_true", help="infer the column types instead"
    )

    sub = add_command(
        "ingest", _run_ingest, "load CSV files into a typed table and a quarantine"
    )
    for name in ("folder", "table", "quarantine"):
        sub.add_argument(name)

    sub = add_command(
        "features", _features, "load every CSV column and derive features from any"
    )
    for name in ("folder", "table", "quarantine"):
        sub.add_argument(name)
    add_features_arg(sub, ERROR_FEATURES)

    sub = add_command(
        "merge", _merge, "apply a feed of new and corrected readings to a stored table"
    )
    for name in ("feed", "table", "quarantine"):
        sub.add_argument(name)
    sub.add_argument(
        "--start-from", metavar="PATH", help="first replace the table with this one"
    )

    sub = add_command(
        "stream", _run_stream, "keep a table current as files arrive in a folder"
    )
    sub.add_argument("job", choices=[*_PLAIN_STREAMS, *_SCORING_STREAMS, "retraining"])
    sub.add_argument(
        "inbox", help="where CSV files, or Parquet readings or messages, arrive"
    )
    sub.add_argument("folder", help="where the job keeps its checkpoint and tables")
    sub.add_argument(
        "--using", metavar="PATH", help="the classifiers, or a history to retrain on"
    )
    sub.add_argument(
        "--every", metavar="INTERVAL", help="keep running; default: catch up once"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spindlecast").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(100, truncate=False)
