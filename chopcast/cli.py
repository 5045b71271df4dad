"""Command-line interface with one subcommand per job, each taking input and output locations."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.errors import ChopcastError, InvalidInputError
from chopcast.models.search import SearchSpace
from chopcast.operators.candles import normalize_candles
from chopcast.operators.horizons import PERIODS
from chopcast.operators.screening import screen_for_training
from chopcast.operators.universe import listed_coins
from chopcast.plans import (
    charts,
    daily,
    forecasting,
    history,
    landing,
    loading,
    preprocessing,
    training,
    tuning,
)
from chopcast.queries.catalog import named_queries
from chopcast.schemas import CANDLE_SCHEMA, FEATURE_SCHEMA, FILE_SCHEMA, SCORE_SCHEMA
from chopcast.session import build_session
from chopcast.sources import model_files, reports, snapshots
from chopcast.sources.feature_files import read_features
from chopcast.sources.folders import read_folder, stream_folder, update_mirror
from chopcast.sources.tables import read_table, stream_table
from chopcast.sources.universe import read_universe
from chopcast.streaming.candles import LiveBars, LiveIndicators, VolatilityAlerts
from chopcast.streaming.job import StreamJob
from chopcast.streaming.scores import DailyWinner, LiveScoring
from chopcast.streaming.snapshots import SnapshotIngest

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

# How often a running stream polls for files that Spark's own file listing skips.
_SYNC_INTERVAL_SECONDS = 300

# An option is required unless it has a default here.
_OPTIONS = {
    "--out": {"help": "folder for the job's output"},
    "--responses": {"help": "table of the price provider's responses"},
    "--universe": {
        "help": "table of the coins to track, or .txt file with one per line"
    },
    "--candles": {"help": "table of candles"},
    "--scores": {"help": "table of logged scores"},
    "--snapshots": {
        "help": "folder of snapshot files, .parquet table of them, or output of land"
    },
    "--features": {"help": "the stored feature table"},
    "--format": {
        "help": "format of the features",
        "choices": ["csv", "parquet"],
        "default": "csv",
    },
    "--model": {"help": "folder of the model bundle"},
    "--reports": {"help": "folder of the published reports"},
    "--charts": {"help": "output folder of the charts job"},
    "--coin": {"help": "a tracked coin"},
    "--period": {"choices": list(PERIODS), "default": charts.DEFAULT_PERIOD},
    "--date": {
        "help": "default: today in UTC",
        "type": date.fromisoformat,
        "default": None,
    },
    "--as-of": {
        "help": "default: now",
        "type": datetime.fromisoformat,
        "default": None,
    },
    "--since": {"help": "first day to raise alerts for", "type": date.fromisoformat},
    "--loads": {
        "help": "load dates",
        "type": date.fromisoformat,
        "nargs": "+",
        "default": None,
    },
    "--fits": {
        "help": "fits to run at once; default: by size",
        "type": int,
        "default": None,
    },
    "--folds": {
        "help": "how to cut folds",
        "choices": ["date", "position"],
        "default": "date",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'",
        "default": None,
    },
    "--data": {"help": "folder of Parquet tables"},
    "--name": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--save": {"help": "new folder to store the whole result in", "default": None},
    "--rows": {"help": "rows to print without --save", "type": int, "default": 100},
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _is_parquet_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _read_json_files(spark: SparkSession, location: str) -> DataFrame:
    if _is_parquet_table(location):
        return read_table(spark, location)
    return read_folder(spark, location, "*.json")


def _read_snapshots(spark: SparkSession, args: Arguments) -> DataFrame:
    store = landing.snapshot_store(spark, args.snapshots)
    return (
        store.read()
        if store.exists()
        else snapshots.identify(_read_json_files(spark, args.snapshots))
    )


def _read_candles(spark: SparkSession, args: Arguments) -> DataFrame:
    return normalize_candles(read_table(spark, args.candles))


def _read_selected_loads(spark: SparkSession, args: Arguments) -> DataFrame:
    candles = _read_candles(spark, args)
    return candles.where(F.col("load_date").isin(args.loads)) if args.loads else candles


def _read_feature_table(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_features(spark, args.features, args.format)


def _build_search_space(args: Arguments) -> SearchSpace:
    return SearchSpace(folds=args.folds, concurrent_fits=args.fits)


def _resolve_run_date(args: Arguments) -> date:
    return args.date or datetime.now(UTC).date()


def _resolve_as_of(args: Arguments) -> datetime:
    return args.as_of or datetime.now(UTC)


def _print_rows(df: DataFrame) -> None:
    """Print rows as JSON lines, fetching one partition at a time to the driver."""
    lines = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in lines.toLocalIterator():
        print(line)


@_register_command("land", "--responses", "--universe", "--out")
def _ingest_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Store one snapshot per tracked coin and run date."""
    landing.land(
        read_table(spark, args.responses), read_universe(spark, args.universe), args.out
    )


@_register_command("import", "--snapshots", "--out")
def _import_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Add existing snapshot files to the snapshot store."""
    landing.import_files(_read_snapshots(spark, args), args.out)


@_register_command("backfill", "--snapshots", "--out")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Parse all snapshots into a typed archive."""
    loading.backfill(_read_snapshots(spark, args), args.out)


@_register_command("merge", "--candles", "--snapshots", "--out")
def _merge_candles(spark: SparkSession, args: Arguments) -> None:
    """Upsert snapshots into the candle history."""
    history.merge_snapshots(
        _read_candles(spark, args), _read_snapshots(spark, args), args.out
    )


@_register_command("bars", "--candles", "--loads", "--out")
def _upsert_bars(spark: SparkSession, args: Arguments) -> None:
    """Upsert the given loads, or all candles, into the stored daily bars."""
    history.upsert_candles(_read_selected_loads(spark, args), args.out)


@_register_command("preprocess", "--snapshots", "--format", "--out")
def _preprocess(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table from the newest snapshots."""
    preprocessing.preprocess(_read_snapshots(spark, args), args.out, args.format)


@_register_command("refresh", "--candles", "--loads", "--out")
def _refresh_features(spark: SparkSession, args: Arguments) -> None:
    """Upsert loads into the stored bars, rebuild the Parquet features, and list changed labels."""
    preprocessing.refresh_features(_read_selected_loads(spark, args), args.out)


@_register_command("tune", "--features", "--format", "--fits", "--folds", "--out")
def _tune(spark: SparkSession, args: Arguments) -> None:
    """Search for the best setting and record every trial, resuming an unfinished search."""
    tuning.tune(_read_feature_table(spark, args), args.out, _build_search_space(args))


@_register_command("train", "--features", "--format", "--fits", "--folds", "--model")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Tune, select features, refit, and store the model with its results."""
    training.train(
        _read_feature_table(spark, args), args.model, _build_search_space(args)
    )


@_register_command("refit", "--features", "--format", "--model")
def _refit(spark: SparkSession, args: Arguments) -> None:
    """Fit and store a compact model without tuning."""
    training.refit(screen_for_training(_read_feature_table(spark, args)), args.model)


@_register_command(
    "forecast", "--features", "--format", "--model", "--reports", "--date"
)
def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Rank the coins with the stored model and publish the day's report."""
    forecasting.forecast(
        _read_feature_table(spark, args),
        args.model,
        args.reports,
        _resolve_run_date(args),
    )


@_register_command("charts", "--candles", "--universe", "--model", "--as-of", "--out")
def _build_chart_data(spark: SparkSession, args: Arguments) -> None:
    """Store the price series and the importance shares that charts are drawn from."""
    universe = read_universe(spark, args.universe)
    model = model_files.of_folder(spark, args.model)
    charts.publish_charts(
        _read_candles(spark, args), universe, model, _resolve_as_of(args), args.out
    )


@_register_command(
    "daily",
    "--responses",
    "--universe",
    "--candles",
    "--date",
    "--as-of",
    "--fits",
    "--out",
)
def _run_daily_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Run land, preprocess, train, forecast and charts in order."""
    responses = read_table(spark, args.responses)
    universe = read_universe(spark, args.universe)
    candles = _read_candles(spark, args)
    search_space = SearchSpace(concurrent_fits=args.fits)
    daily.run_day(
        responses,
        universe,
        candles,
        args.out,
        _resolve_run_date(args),
        _resolve_as_of(args),
        search_space,
    )


@_register_command("show-report", "--reports", "--date")
def _show_report(spark: SparkSession, args: Arguments) -> None:
    """Print the day's report, or else the newest."""
    report = reports.current(
        _read_json_files(spark, args.reports), [_resolve_run_date(args)]
    )
    file_name, is_valid = report.select("file_name", "valid").first()
    if not is_valid:
        raise InvalidInputError(f"The report {file_name} is not valid")
    _print_rows(report.select(*reports.PUBLIC_FIELDS))


@_register_command("show-chart", "--charts", "--coin", "--period")
def _show_chart(spark: SparkSession, args: Arguments) -> None:
    """Print one coin's closing prices over a period."""
    _print_rows(charts.look_up_series(spark, args.charts, args.coin, args.period))


@_register_command("show-importances", "--charts")
def _show_importances(spark: SparkSession, args: Arguments) -> None:
    """Print the slices of the feature importance chart."""
    _print_rows(charts.look_up_shares(spark, args.charts))


@_register_command("show-coins", "--universe")
def _show_coins(spark: SparkSession, args: Arguments) -> None:
    """Print the tracked coins in list order."""
    _print_rows(
        listed_coins(read_universe(spark, args.universe)).orderBy("list_position")
    )


def _run_streaming_job(
    job: StreamJob, table: str, schema: str, args: Arguments
) -> None:
    job.start(stream_table(job.spark, table, schema), args.every).awaitTermination()


@_register_command("stream-snapshots", "--snapshots", "--every", "--out")
def _stream_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Keep the newest version of every candle as snapshot files land."""
    job = SnapshotIngest(spark, args.out)
    if _is_parquet_table(args.snapshots):
        _run_streaming_job(job, args.snapshots, FILE_SCHEMA, args)
        return
    mirror_path = f"{args.out}/mirror"
    query = job.start(stream_folder(spark, args.snapshots, mirror_path), args.every)
    while not query.awaitTermination(_SYNC_INTERVAL_SECONDS):
        update_mirror(spark, args.snapshots, mirror_path)


@_register_command("stream-bars", "--candles", "--every", "--out")
def _stream_bars(spark: SparkSession, args: Arguments) -> None:
    """Keep daily bars current as candles arrive."""
    _run_streaming_job(LiveBars(spark, args.out), args.candles, CANDLE_SCHEMA, args)


@_register_command("stream-indicators", "--candles", "--every", "--out")
def _stream_indicators(spark: SparkSession, args: Arguments) -> None:
    """Keep each coin's newest indicators current as candles arrive."""
    _run_streaming_job(
        LiveIndicators(spark, args.out), args.candles, CANDLE_SCHEMA, args
    )


@_register_command("stream-alerts", "--candles", "--since", "--every", "--out")
def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Flag unusually volatile days as candles arrive. The first run fits the thresholds."""
    job = VolatilityAlerts(spark, args.out, args.since)
    if not job.is_fitted():
        job.fit(_read_candles(spark, args))
    _run_streaming_job(job, args.candles, CANDLE_SCHEMA, args)


@_register_command("stream-scoring", "--features", "--model", "--every", "--out")
def _stream_scoring(spark: SparkSession, args: Arguments) -> None:
    """Keep each coin's newest score as Parquet feature rows arrive."""
    _run_streaming_job(
        LiveScoring(spark, args.out, args.model), args.features, FEATURE_SCHEMA, args
    )


@_register_command("stream-winners", "--scores", "--every", "--out")
def _stream_most_volatile(spark: SparkSession, args: Arguments) -> None:
    """Keep each day's most volatile coin current as scores are logged."""
    _run_streaming_job(DailyWinner(spark, args.out), args.scores, SCORE_SCHEMA, args)


@_register_command("query", "--name", "--data", "--save", "--rows")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a data folder, and store its result or print its first rows."""
    result = named_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        _print_rows(result.limit(args.rows))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chopcast", description="Volatility forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            kwargs = _OPTIONS[option]
            subparser.add_argument(option, required="default" not in kwargs, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chopcast").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except ChopcastError as error:
        log.error("%s", error)
        return 1
    return 0
