"""Run a job, import files, keep feature tables current, train models, or score a table."""

import argparse
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, time
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from millrace.features.store import FeatureStore
from millrace.jobs.catalog import Job, discover_jobs
from millrace.jobs.flowers.classifier import train_classifier
from millrace.jobs.flowers.pictures import ingest_folder
from millrace.jobs.housing.values import tune_network
from millrace.jobs.inputs import read_input, read_input_stream
from millrace.jobs.news.classifier import train_label_model
from millrace.jobs.players.positions import train_position_model
from millrace.jobs.taxi import fares, features
from millrace.jobs.wine.samples import split_samples
from millrace.jobs.wine.tuning import tune_and_promote
from millrace.preparation.pictures import ThumbnailFeatures
from millrace.session import build_session
from millrace.sources.delimited import DelimitedFiles
from millrace.sources.files import read_lines
from millrace.sources.ranges import Period
from millrace.sources.tables import write_table
from millrace.streaming.sinks import await_all
from millrace.tracking.registry import Registry
from millrace.tracking.runs import Tracker

Command = Callable[[SparkSession, Namespace], DataFrame | None]

OPTIONS = {
    "data": {"required": True, "help": "folder with one <table>.parquet per input"},
    "store": {"required": True, "help": "folder of the feature tables"},
    "database": {
        "default": "features",
        "help": "database in which SQL finds the feature tables",
    },
    "models": {
        "required": True,
        "help": "folder of the run log, the models and the registry",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "first UTC moment, like 2016-02-01",
    },
    "end": {"type": datetime.fromisoformat, "help": "first UTC moment after the range"},
    "output": {
        "help": "new folder for the result; without it, the first rows are shown"
    },
}


def _span(text: str) -> slice:
    start, stop = text.split(":")
    return slice(int(start) if start else None, int(stop) if stop else None)


ARG_PARSERS = {
    int: int,
    float: float,
    str: str,
    datetime: datetime.fromisoformat,
    time: time.fromisoformat,
    slice: _span,
}


def _job_options(job: Job) -> dict[str, dict]:
    """An option for each of a job's own parameters whose value can be written as text."""
    options = {}
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        kind = (*get_args(parameter.annotation), parameter.annotation)[0]
        if isinstance(kind, type) and kind in ARG_PARSERS:
            options[parameter.name] = {
                "type": ARG_PARSERS[kind],
                "default": parameter.default,
                "help": "default: %(default)s",
            }
    return options


def _get_feature_store(spark: SparkSession, args: Namespace) -> FeatureStore:
    return FeatureStore(spark, args.store, args.database)


def _get_registry(spark: SparkSession, args: Namespace) -> Registry:
    return Registry(Tracker(spark, args.models))


def _read_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input(spark, args.data, "taxi_trips")


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the listed jobs from end to end."""
    settings = {name: getattr(args, name) for name in _job_options(args.job)}
    return args.job(spark, args.data, **settings)


def import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert a folder of CSV files to a table with inferred types, and count damaged lines."""
    files = DelimitedFiles(read_lines(spark, args.folder, "*.csv"), args.separator)
    return (
        files.load(files.infer_fields(), args.table)
        .damaged_lines.groupBy("damage")
        .count()
    )


def import_pictures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a tree with one folder of pictures per class as a table, and count each class."""
    return ingest_folder(spark, args.folder, args.table).groupBy("label").count()


def create_features(spark: SparkSession, args: Namespace) -> None:
    """Create the taxi feature tables from the trips of a range."""
    features.create_features(
        _get_feature_store(spark, args),
        _read_trips(spark, args),
        Period(args.start, args.end),
    )


def update_features(spark: SparkSession, args: Namespace) -> None:
    """Merge the features of a range's trips into the taxi feature tables."""
    features.update_features(
        _get_feature_store(spark, args),
        _read_trips(spark, args),
        Period(args.start, args.end),
    )


def backfill_features(spark: SparkSession, args: Namespace) -> None:
    """Fill the pickup feature table month by month, resuming after the last finished month."""
    whole = Period(args.start, args.end)
    features.backfill_pickup_features(
        _get_feature_store(spark, args), _read_trips(spark, args), whole
    )


def stream_features(spark: SparkSession, args: Namespace) -> None:
    """Add the trips that have arrived since the last time to the taxi feature tables."""
    trips = read_input_stream(spark, args.data, "taxi_trips")
    store = _get_feature_store(spark, args)
    await_all(
        features.PICKUP.add(store, trips, f"{args.checkpoint}/pickup", args.every),
        features.DROPOFF.add(store, trips, f"{args.checkpoint}/dropoff", args.every),
    )


def train_fares(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the fare model on stored features and register it as 'taxi_fare'."""
    registry = _get_registry(spark, args)
    fares.train_fare_model(
        _get_feature_store(spark, args), registry, _read_trips(spark, args)
    )
    return registry.versions(fares.MODEL_NAME)


def score_fares(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate the fares of raw trips with the latest fare model."""
    return fares.score_trips(
        _get_feature_store(spark, args),
        _get_registry(spark, args),
        _read_trips(spark, args),
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model and register it as the next version of its name."""
    registry = _get_registry(spark, args)
    match args.name:
        case "wine_quality":
            samples = split_samples(read_input(spark, args.data, "wine_samples"))
            tune_and_promote(registry, samples, sweep_id=args.sweep)
        case "house_value":
            tune_network(registry, read_input(spark, args.data, "housing_blocks"))
        case "fake_news":
            articles = read_input(spark, args.data, "news_articles")
            registry.register(
                args.name, train_label_model(registry.tracker, articles).run_id
            )
        case "player_position":
            seasons = read_input(spark, args.data, "player_stats")
            registry.register(
                args.name, train_position_model(registry.tracker, seasons).run_id
            )
        case "flower_kind":
            images = read_input(spark, args.data, "flower_images")
            trained = train_classifier(registry.tracker, images, ThumbnailFeatures())
            registry.register(args.name, trained.run_id)
    return registry.versions(args.name)


def move(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put a version of a registered model into a stage."""
    registry = _get_registry(spark, args)
    registry.move(args.name, args.version, args.stage)
    return registry.versions(args.name)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a stored model's answers to a Parquet table that fits its signature."""
    return (
        _get_registry(spark, args)
        .load_address(args.address)
        .score(spark.read.parquet(args.table))
    )


def _build_parser() -> ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the jobs.").set_defaults(command=None)

    def add(command: Command, *options: str) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command, output=None)
        for option in options:
            added.add_argument(f"--{option}", **OPTIONS[option])
        return added

    jobs = add(run).add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        added = jobs.add_parser(name, description=inspect.getdoc(job))
        added.set_defaults(job=job)
        shared = {option: OPTIONS[option] for option in ("data", "output")}
        for option, details in (shared | _job_options(job)).items():
            added.add_argument(f"--{option.replace('_', '-')}", **details)
    importing = {command: add(command) for command in (import_csv, import_pictures)}
    for added in importing.values():
        added.add_argument("folder", help="folder with the files, at any depth")
        added.add_argument("table", help="new folder for the table")
    importing[import_csv].add_argument("--separator", default=",")
    for command in (create_features, update_features, backfill_features):
        add(command, "data", "store", "database", "start", "end")
    streaming = add(stream_features, "data", "store", "database")
    streaming.add_argument(
        "--checkpoint", required=True, help="folder for the streams' progress"
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, like '1 minute'"
    )
    add(train_fares, "data", "store", "database", "models")
    add(score_fares, "data", "store", "database", "models", "output")
    names = [
        "wine_quality",
        "house_value",
        "fake_news",
        "player_position",
        "flower_kind",
    ]
    training = add(train, "data", "models")
    training.add_argument("name", choices=names)
    training.add_argument(
        "--sweep", help="id of the wine sweep; given again, the sweep resumes"
    )
    moving = add(move, "models")
    moving.add_argument("name")
    moving.add_argument("version", type=int)
    moving.add_argument("stage", help="None, Staging, Production or Archived")
    scoring = add(score, "models", "output")
    scoring.add_argument(
        "address", help="models:/<name>/<version or stage> or runs:/<id>/model"
    )
    scoring.add_argument("table")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    args = _build_parser().parse_args(arguments)
    if args.command is None:
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    result = args.command(build_session(), args)
    if args.output:
        write_table(result, args.output)
    elif result is not None:
        result.show()
