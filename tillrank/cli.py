"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillrank.jobs.batch_scoring import score_json_files
from tillrank.jobs.consumer import score_topic
from tillrank.jobs.daily_run import RETRY_DELAY_SECONDS, daily_run
from tillrank.jobs.producer import Feed, publish_feed
from tillrank.jobs.retention import RETENTION_DAYS, RETENTION_TABLES, CustomerRecords
from tillrank.jobs.sales_mart import SalesMart
from tillrank.plans import (
    files,
    messages,
    models,
    reports,
    score_table,
    scoring,
    steps,
    streams,
    warehouse,
)
from tillrank.rules import AS_OF, DATE_FORMAT, ScoringRules
from tillrank.schemas import (
    FEED_RESPONSES_SCHEMA,
    PURCHASES_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from tillrank.session import build_session
from tillrank.sinks.score_table import FolderScoreTable, JdbcScoreTable, ScoreTable
from tillrank.sources.tables import read_table
from tillrank.sources.topics import open_topic
from tillrank.storage import Folder, temporary_scratch
from tillrank.streaming.ingest import Archiver, PurchaseUpserts, Quarantine
from tillrank.streaming.monitors import DailyRevenue, IngestWindows
from tillrank.streaming.scoring import BatchScores, CumulativeScores, ScoreChanges

# Read credentials from the environment because command-line arguments are visible to other users.
CREDENTIAL_ENV_VARS = {"user": "TILLRANK_DB_USER", "password": "TILLRANK_DB_PASSWORD"}

# Streaming jobs that only require a topic, a folder and the scoring rules.
STREAM_JOBS = {
    "batch-scores": BatchScores,
    "cumulative-scores": CumulativeScores,
    "score-changes": ScoreChanges,
    "archive": Archiver,
    "quarantine": Quarantine,
    "upserts": PurchaseUpserts,
    "daily-revenue": DailyRevenue,
    "ingest-windows": IngestWindows,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillrank").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        args.command(spark, args)


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the :mod:`tillrank.plans` modules, keyed by name."""
    modules = (
        scoring,
        steps,
        messages,
        files,
        score_table,
        streams,
        reports,
        models,
        warehouse,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the feed and publish its records to the topic."""
    rejected_folder = Folder(spark, args.folder) / "rejected"
    publish_feed(
        _resolve_feed(spark, args),
        open_topic(spark, args.topic),
        rejected_folder,
        args.run_id,
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the topic's new messages and append the scores to the score table."""
    folder = Folder(spark, args.folder)
    topic = open_topic(spark, args.topic)
    checkpoint = None if args.full_history else folder / "checkpoint"
    score_topic(
        topic,
        checkpoint,
        _table(spark, args),
        folder / "set_aside",
        _build_scoring_rules(args),
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish and then score, retrying a failed stage once."""
    daily_run(
        _resolve_feed(spark, args),
        open_topic(spark, args.topic),
        _table(spark, args),
        Folder(spark, args.folder),
        _build_scoring_rules(args),
        full_history=args.full_history,
        run_id=args.run_id,
        retry_delay=args.retry_delay,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the topic's new messages, storing its tables in the folder."""
    job_class = STREAM_JOBS[args.job]
    job_class(
        open_topic(spark, args.topic),
        Folder(spark, args.folder) / args.job,
        _build_scoring_rules(args),
    ).run()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the changes written by "stream upserts" into its purchase history."""
    PurchaseUpserts(
        open_topic(spark, args.topic), Folder(spark, args.folder) / "upserts"
    ).compact()


def _score_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the purchases in a folder of JSON files."""
    _write_or_show(
        score_json_files(
            spark, args.json_folder, _build_scoring_rules(args), args.layout
        ),
        args.output,
    )


def _load_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a Parquet table of purchases into the sales mart."""
    purchases_df = spark.read.schema(PURCHASES_SCHEMA).parquet(args.purchases)
    SalesMart(Folder(spark, args.folder), args.date_format).load(
        purchases_df, args.load_no
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete inactive customers from the stored history, archive and scores."""
    store = CustomerRecords(Folder(spark, args.folder), _build_scoring_rules(args))
    if args.start_from:
        store.start_from(
            {
                name: read_table(spark, args.start_from, name)
                for name in RETENTION_TABLES
            }
        )
    messages_df = spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(args.messages)
    report_df, paths_to_delete = store.purge(messages_df, args.retention_days)
    _write_or_show(report_df, args.output)
    if paths_to_delete:
        raise SystemExit(
            f"to complete the erasure, delete {', '.join(paths_to_delete)}"
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    _write_or_show(discover_plans()[args.name](spark, args.data_dir), args.output)


def _resolve_feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    return args.url or spark.read.schema(FEED_RESPONSES_SCHEMA).parquet(args.responses)


def _build_scoring_rules(args: argparse.Namespace) -> ScoringRules:
    return ScoringRules(args.as_of, args.date_format, args.null_score, args.rank_error)


def _table(spark: SparkSession, args: argparse.Namespace) -> ScoreTable:
    if not args.database.startswith("jdbc:"):
        return FolderScoreTable(Folder(spark, args.database) / args.table)
    properties = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    if args.jdbc_class:
        properties["driver"] = args.jdbc_class
    return JdbcScoreTable(
        spark, args.database, args.table, properties, args.connections
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    topic_parser = argparse.ArgumentParser(add_help=False)
    topic_parser.add_argument(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )
    topic_parser.add_argument(
        "--folder", required=True, help="keeps checkpoints and side tables"
    )

    feed_parser = argparse.ArgumentParser(add_help=False)
    source_group = feed_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", action="append", help="a feed URL; may be given many times"
    )
    source_group.add_argument(
        "--responses", help="a Parquet table of recorded responses"
    )
    feed_parser.add_argument(
        "--run-id", help="a name under which this run publishes only once"
    )

    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument(
        "--database", required=True, help="a JDBC URL, or a folder"
    )
    table_parser.add_argument(
        "--table", default=JdbcScoreTable.name, help="default: %(default)s"
    )
    table_parser.add_argument(
        "--jdbc-class", help="needed if its jar comes from --jars or --packages"
    )
    table_parser.add_argument(
        "--connections", type=int, default=JdbcScoreTable.connections
    )
    table_parser.add_argument(
        "--full-history", action="store_true", help="score the whole topic"
    )

    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=AS_OF, help="as yyyy-mm-dd"
    )
    rules_parser.add_argument(
        "--date-format", default=DATE_FORMAT, help="default: %(default)s"
    )
    rules_parser.add_argument(
        "--null-score", type=int, help="the score of a missing metric"
    )
    rules_parser.add_argument(
        "--rank-error", type=float, default=0.0, help="for approximate quartiles"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )

    parser = argparse.ArgumentParser(prog="tillrank", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    add_command("publish", _publish, feed_parser, topic_parser)
    add_command("score", _score, topic_parser, table_parser, rules_parser)

    daily_parser = add_command(
        "daily", _daily, feed_parser, topic_parser, table_parser, rules_parser
    )
    daily_parser.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="in seconds"
    )

    stream_parser = add_command("stream", _stream, topic_parser, rules_parser)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    add_command("compact-upserts", _compact, topic_parser)

    score_files_parser = add_command(
        "score-files", _score_files, rules_parser, output_parser
    )
    score_files_parser.add_argument("json_folder")
    score_files_parser.add_argument(
        "--layout", choices=["lines", "arrays", "mixed"], default="mixed"
    )

    load_mart_parser = add_command("load-mart", _load_mart)
    load_mart_parser.add_argument("purchases")
    load_mart_parser.add_argument(
        "--folder", required=True, help="keeps the facts and dimensions"
    )
    load_mart_parser.add_argument(
        "--load-no", type=int, required=True, help="each number loads only once"
    )
    load_mart_parser.add_argument(
        "--date-format", default=DATE_FORMAT, help="default: %(default)s"
    )

    purge_parser = add_command("purge", _purge, rules_parser, output_parser)
    purge_parser.add_argument("--folder", required=True, help="keeps the three tables")
    purge_parser.add_argument(
        "--messages", required=True, help="a Parquet table of the topic's messages"
    )
    purge_parser.add_argument(
        "--start-from", help="a data folder whose tables fill a new --folder"
    )
    purge_parser.add_argument("--retention-days", type=int, default=RETENTION_DAYS)

    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument(
        "name", choices=sorted(discover_plans()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    return parser
