"""Run a job over a directory of tables, or crawl the live service."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from playlist_engine.jobs import JOBS
from playlist_engine.plans.catalog.build import build_catalog
from playlist_engine.plans.catalog.crawl import CrawlStore
from playlist_engine.plans.ingest.album_files import load_album_folder
from playlist_engine.reporting import logger
from playlist_engine.session import build_session
from playlist_engine.sources.fetch import RetryPolicy, open_reply_log
from playlist_engine.sources.live import LiveService, ServiceSettings
from playlist_engine.sources.lookup import ArchivedReplies, FetchedReplies


def crawl_live(
    spark: SparkSession,
    playlist_file: str,
    output_dir: str,
    concurrency: int = 8,
    keys_per_commit: int = 100_000,
    parameters: str = "",
    max_calls: int = RetryPolicy.max_attempts,
    default_wait: int = RetryPolicy.default_wait_seconds,
) -> DataFrame:
    """Build the track catalog with a resumable live crawl of the playlist ids in a text file.

    `parameters` is a query string, such as "market=DE&locale=de", sent with every request.
    """
    query_params = dict(parse_qsl(parameters, keep_blank_values=True))
    service = LiveService(ServiceSettings.from_environment(), concurrency, query_params)
    playlist_ids = spark.read.text(playlist_file)
    store = CrawlStore(spark, f"{output_dir}/documents")
    source = FetchedReplies(
        service, f"{output_dir}/replies", RetryPolicy(max_calls, default_wait)
    )
    store.crawl(playlist_ids, source, keys_per_commit=keys_per_commit)
    archive = ArchivedReplies(open_reply_log(spark, source.folder).read())
    return build_catalog(playlist_ids, archive, output_dir).rows


def load_albums(
    spark: SparkSession, json_lines_dir: str, quarantine_dir: str
) -> DataFrame:
    """Load a directory of JSON Lines album documents as album-track rows."""
    return load_album_folder(spark, json_lines_dir, quarantine_dir).kept


COMMANDS = (crawl_live, load_albums, *JOBS.values())


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> None:
    """Run a command, then write its result as Parquet or show the first rows."""
    options = vars(_build_parser(commands).parse_args(argv))
    command = options.pop("command")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logger.setLevel(logging.INFO)
    result = command(build_session(command.__name__), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()


def _build_parser(commands: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlist_engine", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--result", help="write the rows as Parquet to this new folder"
        )
        _add_parameters(subparser, command)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a command's required parameters as positional arguments and the rest as options."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif default is None:
            parser.add_argument(flag)
        else:
            arg_type = (
                datetime.fromisoformat
                if isinstance(default, datetime)
                else type(default)
            )
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
