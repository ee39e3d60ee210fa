"""The command line: one subcommand per job. Run ``python -m adtrail --help``, or pass this file to ``spark-submit``."""

import argparse
import inspect
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adtrail import schemas
from adtrail.catalog import find_queries
from adtrail.operators.messages import encode_events
from adtrail.operators.profiles import (
    ERROR_MESSAGES,
    STATUS_BAD_REQUEST,
    PAGE_SIZE,
    STATUS_NOT_FOUND,
    get_user_profile,
)
from adtrail.plans.maintenance import (
    consolidation,
    erasure,
    reconciliation,
    store_upkeep,
)
from adtrail.plans.messages.archive import ArchiveSinks, load_archive
from adtrail.plans.profiles.export import write_profile_export
from adtrail.plans.profiles.lookups import write_responses
from adtrail.session import build_session
from adtrail.sources import generator
from adtrail.sources.datasets import default_batch_bytes, stream_files
from adtrail.sources.history import History, query_history
from adtrail.sources.keyed_store import KeyedStore
from adtrail.sources.message_log import publish_messages, read_messages
from adtrail.sources.tables import Table
from adtrail.streaming.ingest import RETENTION, Sinks, ingest_log, replay_backlog
from adtrail.streaming.producer import publish_stream
from adtrail.streaming.serving import VERSIONED_RESPONSES_SCHEMA, serve_live_store


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish synthetic events: --size of them at once, or with --checkpoint a stream until stopped."""
    start = time.time() if args.start is None else args.start
    events = generator.generate_ad_events(spark, args.size, args.seed, start, args.rate)
    if events.isStreaming:
        publish_stream(events, args.log, args.checkpoint).awaitTermination()
    else:
        print(f"published {publish_messages(encode_events(events), args.log)} events")


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a Parquet table of typed events to the message log."""
    events = spark.read.schema(schemas.EVENTS_SCHEMA).parquet(args.events)
    print(f"published {publish_messages(encode_events(events), args.log)} events")


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the message log into the history and the keyed store, setting bad messages aside."""
    locations = (
        args.log,
        args.checkpoint,
        args.history,
        args.store,
        args.quarantine,
        args.ledger,
    )
    ingest_log(
        spark, *locations, args.interval, args.batch_bytes, args.json_lines
    ).awaitTermination()


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Catch up after a long stop, leaving out the messages that have expired."""
    messages = read_messages(
        spark, args.log, batch_bytes=args.batch_bytes or default_batch_bytes(spark)
    )
    sinks = Sinks.at(spark, args.history, args.store, args.quarantine, args.ledger)
    replay_backlog(
        messages,
        sinks,
        args.checkpoint,
        args.as_of,
        timedelta(days=args.retention_days),
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an archive's folders of JSON lines into the history, each folder once."""
    load_archive(
        spark,
        args.archive,
        ArchiveSinks.at(spark, args.history, args.quarantine, args.report),
    )


def profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one user's most recent events as JSON."""
    if not args.user_id:
        sys.exit(ERROR_MESSAGES[STATUS_BAD_REQUEST])
    body = get_user_profile(
        KeyedStore(spark, args.store).read_bucket_of(args.user_id),
        args.user_id,
        args.page_size,
    )
    if body is None:
        sys.exit(ERROR_MESSAGES[STATUS_NOT_FOUND])
    print(json.dumps(json.loads(body), indent=2))


def lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a Parquet table of lookup requests."""
    requests = spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(args.requests)
    write_responses(
        requests, KeyedStore(spark, args.store).read(), args.responses, args.page_size
    )


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the request files that arrive in a folder, while the store is being written."""
    requests = stream_files(spark, args.requests, schemas.REQUESTS_SCHEMA)
    store = KeyedStore(spark, args.store)
    responses = Table(spark, args.responses, VERSIONED_RESPONSES_SCHEMA)
    serve_live_store(
        requests, store, responses, args.checkpoint, args.page_size, args.interval
    ).awaitTermination()


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every profile as a line of JSON, and print the folder that holds the files."""
    print(
        write_profile_export(
            KeyedStore(spark, args.store).read(), args.output, args.page_size
        ).path
    )


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small writes that the ingest has left in both sinks."""
    for table in (History(spark, args.history), KeyedStore(spark, args.store)):
        print(
            f"merged {consolidation.merge_small_writes(table)} writes of {table.path}"
        )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep only the newest version of each cell of the store."""
    store_upkeep.compact(KeyedStore(spark, args.store))


def trim(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire the store's old records without changing any profile."""
    store_upkeep.trim(
        KeyedStore(spark, args.store),
        timedelta(hours=args.max_age_hours),
        args.page_size,
    )


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the keys on which the history and the store disagree, and show the latest days' counts."""
    history = History(spark, args.history)
    store = KeyedStore(spark, args.store)
    reconciliation.reconcile(history.read(), store.read(), args.output).orderBy(
        "day", ascending=False
    ).show()


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the history's events that the store lacks."""
    reconciliation.backfill_store(
        History(spark, args.history).read(), KeyedStore(spark, args.store)
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the users of a Parquet table from both sinks. Fails while folders of earlier runs are left to delete."""
    tables = History(spark, args.history), KeyedStore(spark, args.store)
    try:
        erasure.erase_users(spark.read.parquet(args.users), *tables)
    except erasure.IncompleteErasure as error:
        sys.exit(str(error))


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on the table "history". Write its result as Parquet, or show the first rows."""
    _write_or_show(query_history(spark, args.history, args.statement), args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder. Write its result as Parquet, or show the first rows."""
    _write_or_show(find_queries()[args.name](spark, args.data_dir), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _utc_time(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adtrail", description="Ingest, look up and analyse advertising events."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable, *locations: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__,
            help=_docstring_summary(job),
            description=_docstring_summary(job),
        )
        command.set_defaults(job=job)
        for name in locations:
            command.add_argument(f"--{name}", required=True, metavar="PATH")
        return command

    producer = add(generate, "log")
    extent = producer.add_mutually_exclusive_group(required=True)
    extent.add_argument("--size", type=int)
    extent.add_argument("--checkpoint", metavar="PATH")
    producer.add_argument("--seed", type=int, default=generator.DEFAULT_SEED)
    producer.add_argument(
        "--start", type=float, help="epoch second of the first event; by default now"
    )
    producer.add_argument(
        "--rate",
        type=int,
        default=generator.EVENTS_PER_SECOND,
        help="events per second",
    )
    add(publish, "events", "log")

    live, catch_up = (
        add(job, "log", "checkpoint", "history", "store", "quarantine")
        for job in (ingest, replay)
    )
    for command in (live, catch_up):
        command.add_argument(
            "--ledger", metavar="PATH", help="table of each batch's counts by outcome"
        )
        command.add_argument(
            "--batch-bytes", type=int, help="bytes of log files per micro-batch"
        )
    live.add_argument(
        "--json-lines",
        action="store_true",
        help="the log holds text files, one payload per line",
    )
    catch_up.add_argument(
        "--as-of",
        type=_utc_time,
        default=datetime.now(UTC),
        help="ISO time; by default now",
    )
    catch_up.add_argument("--retention-days", type=float, default=RETENTION.days)
    add(backfill, "archive", "history", "quarantine", "report")

    one_user = add(profile, "store")
    one_user.add_argument("user_id")
    in_bulk = add(lookup, "requests", "store", "responses")
    service = add(serve, "requests", "store", "responses", "checkpoint")
    for command in (live, service):
        command.add_argument(
            "--interval",
            help='such as "10 seconds"; without it the job catches up and ends',
        )
    documents = add(export, "store", "output")

    add(consolidate, "history", "store")
    add(compact, "store")
    retention = add(trim, "store")
    retention.add_argument(
        "--max-age-hours",
        type=float,
        default=store_upkeep.MAX_RECORD_AGE / timedelta(hours=1),
    )
    for command in (one_user, in_bulk, service, documents, retention):
        command.add_argument(
            "--page-size", type=int, default=PAGE_SIZE, help="events in a profile"
        )
    add(reconcile, "history", "store", "output")
    add(repair, "history", "store")
    add(erase, "users", "history", "store")
    ad_hoc = add(sql, "history")
    ad_hoc.add_argument("statement")
    ad_hoc.add_argument("--output", metavar="PATH")

    queries = find_queries()
    ready_made = add(query, "data-dir")
    ready_made.add_argument("name", choices=queries, metavar="name")
    ready_made.add_argument("--output", metavar="PATH")
    ready_made.formatter_class = argparse.RawDescriptionHelpFormatter
    ready_made.epilog = "queries:\n" + "\n".join(
        f"  {name}: {_docstring_summary(found)}" for name, found in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("adtrail").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(args.master), args)


if __name__ == "__main__":
    main()
