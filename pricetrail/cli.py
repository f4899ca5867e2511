"""Command-line interface: ``python -m pricetrail COMMAND ...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.titles import TitleRules
from pricetrail.jobs import backlog, importing, loading, modelling, questions, upkeep
from pricetrail.jobs.chat import replay_replies
from pricetrail.models.forest import Forest, TrainedModel
from pricetrail.models.registry import ModelNotFoundError
from pricetrail.models.training import NoTrainingDataError
from pricetrail.operators.search import BudgetError
from pricetrail.session import build_session
from pricetrail.sources.database import Database, ExportedFiles, Layout, Source
from pricetrail.sources.ledger import ConcurrentWriteError
from pricetrail.sources.store import Store, StoreNotFoundError
from pricetrail.sources.tables import SchemaError
from pricetrail.streaming import alerts, chat, scoring, summaries
from pricetrail.streaming.loading import start_listing_ingest, start_page_collection
from pricetrail.streaming.results import settle
from pricetrail.streaming.running import Pace, await_all

_USER_ERRORS = (
    BudgetError,
    ConcurrentWriteError,
    ModelNotFoundError,
    NoTrainingDataError,
    SchemaError,
    StoreNotFoundError,
    importing.ImportMismatchError,
)
_QUERY_MODULES = (
    "collection",
    "market",
    "history",
    "requests",
    "chat",
    "modelling",
    "streams",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [
        importlib.import_module(f"pricetrail.queries.{name}") for name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a predefined query on a data directory."""
    return named_queries()[name](spark, folder)


# CLI arguments mirror each function's signature: required ones are positional, the rest options.
COMMANDS: dict[str, Callable[..., Any]] = {
    "import": importing.import_store,
    "sync": importing.sync_store,
    "collect": loading.collect_pages,
    "ingest": loading.ingest_listings,
    "catch-up": backlog.ingest_daily_runs,
    "validate": upkeep.validate_store,
    "compact": upkeep.compact_history,
    "quarantine": upkeep.quarantine_outliers,
    "merge-duplicates": upkeep.merge_duplicates,
    "stats": questions.market_stats,
    "search": questions.find_offers,
    "discounts": questions.top_discounts,
    "deals": questions.top_deals,
    "deal-outcomes": questions.deal_outcomes,
    "replay-replies": replay_replies,
    "train": modelling.train_price_model,
    "tune": modelling.tune_price_model,
    "score": modelling.score_catalog,
    "retarget": modelling.retarget,
    "refresh": modelling.refresh,
    "stream-pages": start_page_collection,
    "stream-listings": start_listing_ingest,
    "stream-latest-prices": summaries.start_latest_prices,
    "stream-hourly-listings": summaries.start_hourly_listings,
    "stream-market": summaries.start_market_windows,
    "stream-price-drops": alerts.start_price_drops,
    "stream-stale-offers": alerts.start_stale_offers,
    "stream-request-hits": alerts.start_request_hits,
    "stream-dialogs": chat.start_completed_requests,
    "stream-replies": chat.start_replies,
    "stream-sessions": chat.start_sessions,
    "stream-deals": scoring.start_deal_alerts,
    "stream-refresh": scoring.start_model_refresh,
    "serve": chat.start_live_market,
    "settle": settle,
    "query": run_query,
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _names(text: str) -> tuple[str, ...]:
    return tuple(name for name in map(str.strip, text.split(",")) if name)


def _source(path: str) -> Source:
    """Parse a directory of exported tables, or a JSON file with a database "url" and "properties".

    Using a file keeps passwords off the command line.
    """
    if path.endswith(".json"):
        return Database(**json.loads(Path(path).read_text()))
    return ExportedFiles(path)


_CONVERTERS = {
    "source": _source,
    "as_of": _instant,
    "complete_before": _instant,
    "brands": _names,
    "series": _names,
    "cap": float,
    "lateness_hours": float,
    "limit": int,
    "max_price": int,
    "retrain_after": int,
    "files_per_batch": int,
    "n_trees": int,
    "max_depth": int,
    "seed": int,
}
# Parameters that take config objects; each config field becomes a CLI option.
_CONFIG_CLASSES = {
    "pace": Pace,
    "forest": Forest,
    "rules": TitleRules,
    "layout": Layout,
}


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., Any]
) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name in _CONFIG_CLASSES:
            _add_arguments(parser, _CONFIG_CLASSES[name])
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_CONVERTERS.get(name, str),
                default=parameter.default,
                help="default: %(default)r",
            )
        elif name != "spark":
            choices = sorted(named_queries()) if name == "name" else None
            parser.add_argument(name, type=_CONVERTERS.get(name, str), choices=choices)


def _call_with_options(function: Callable[..., Any], options: dict[str, Any]) -> Any:
    kwargs = {
        name: (
            _call_with_options(_CONFIG_CLASSES[name], options)
            if name in _CONFIG_CLASSES
            else options[name]
        )
        for name in inspect.signature(function).parameters
    }
    return function(**kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pricetrail", description="Retail price monitoring on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write a result table to a new folder"
    )
    parser.add_argument(
        "--show", metavar="N", type=int, default=20, help="rows of it to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_arguments(subparser, function)
    return parser


def _output_result(result: Any, options: argparse.Namespace) -> None:
    match result:
        case DataFrame() if options.save:
            result.write.parquet(options.save)
        case DataFrame():
            result.show(options.show, truncate=False)
        case Store():
            print(f"{result.root} is at version {result.version}")
        case TrainedModel():
            print(
                f"trained on {result.n_rows} products; holdout error: {result.holdout_mae}"
            )
        case modelling.Refreshed():
            _output_result(result.trained, options)
            _output_result(result.deals, options)
        case StreamingQuery():
            result.awaitTermination()
        case [StreamingQuery(), *_]:
            await_all(result)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(options.master)
    try:
        _output_result(
            _call_with_options(
                COMMANDS[options.command], {**vars(options), "spark": spark}
            ),
            options,
        )
    except _USER_ERRORS as error:
        print(f"pricetrail: {error}", file=sys.stderr)
        return 1
    return 0
