"""The command line: one command per job."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.catalog import QUERIES
from martwright.errors import CheckFailedError
from martwright.locations import ADDRESSES, open_tables, open_target, open_warehouse
from martwright.plans.incremental.star import append_extract
from martwright.plans.ingest.deliveries import load_files, load_files_with_quarantine
from martwright.plans.publish.job import publish_and_verify
from martwright.plans.publish.targets import KeyValueTarget
from martwright.plans.quality.keys import audit_keys, audit_orphans
from martwright.plans.quality.reconciliation import reconcile
from martwright.plans.reports.standard import REPORTS, build_reports
from martwright.plans.star.build import build_star
from martwright.plans.star.stored import Star
from martwright.plans.workflow.stages import STAGES, Workflow
from martwright.runtime import build_session
from martwright.schema import (
    CSV_RECORDS_TABLE,
    FACT_TABLE,
    RAW_TABLE,
    SCHEMAS,
    STAR_SCHEMAS,
)
from martwright.sources.tables import TableFolder, copy_tables
from martwright.streaming.dimensions import (
    maintain_customer_dimension,
    resolve_sales_keys,
)
from martwright.streaming.feed import Feed
from martwright.streaming.ingest import deduplicate_sales, ingest_csv_records
from martwright.streaming.reports import maintain_monthly_report, serve_store_totals

log = logging.getLogger(__name__)

# The streaming jobs, and the table whose arriving files each of them reads.
STREAM_INPUTS = {
    "ingest": CSV_RECORDS_TABLE,
    "deduplicate": RAW_TABLE,
    "customers": RAW_TABLE,
    "monthly-report": RAW_TABLE,
    "keys": RAW_TABLE,
    "store-totals": FACT_TABLE,
}
_REPORTS = {report.name: report for report in REPORTS}
_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data fails one of the job's checks."""
    args = _build_parser().parse_args(arguments)
    if args.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name:28}{function.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    running = SparkSession.getActiveSession()
    name = f"martwright {args.command}"
    with (
        nullcontext(running)
        if running
        else build_session(name, args.master, dict(args.conf))
    ) as spark:
        try:
            args.job(spark, args)
        except CheckFailedError as failure:
            log.error("%s", failure)
            return 1
    return 0


def load(spark: SparkSession, args: Namespace) -> None:
    """Append a folder of CSV files to the raw table, each whole or not at all, and list the refused ones."""
    _show(load_files(args.delivery, open_warehouse(spark, args.warehouse), args.crlf))


def salvage(spark: SparkSession, args: Namespace) -> None:
    """Append the good records of CSV files that are not loaded yet, and quarantine the rest, once per load id."""
    quarantined = load_files_with_quarantine(
        args.delivery, open_warehouse(spark, args.warehouse), args.load_id, args.crlf
    )
    _show(quarantined.groupBy("reason", "bad_column").count().orderBy(F.desc("count")))


def star(spark: SparkSession, args: Namespace) -> None:
    """Build the six dimensions and the fact from the raw table, replacing earlier ones."""
    _show(
        build_star(
            open_tables(spark, args.source).read(RAW_TABLE),
            open_tables(spark, args.star),
            args.strict,
        )
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Build the six reports once, publish them to every target, and verify the counts."""
    targets = [
        open_target(spark, address, dict(args.option)) for address in args.targets
    ]
    # An address may hold a login, so targets are named by their place on the command line instead.
    named = {
        f"{place}: {type(target).__name__}": target
        for place, target in enumerate(targets, start=1)
    }
    _show(
        publish_and_verify(_open_star_schema(spark, args.star), named).orderBy(
            "target", "report"
        )
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Load, build the star and publish, resuming at the first unfinished stage."""
    target = open_target(spark, args.target, dict(args.option))
    landing = open_warehouse(spark, args.warehouse)
    Workflow(
        args.delivery, landing, open_tables(spark, args.star), target, args.crlf
    ).run(args.stage)


def append(spark: SparkSession, args: Namespace) -> None:
    """Add a raw extract to the star in a warehouse without a rebuild, once per extract id."""
    raw = open_tables(spark, args.source).read(RAW_TABLE)
    added = append_extract(raw, open_warehouse(spark, args.warehouse), args.extract_id)
    log.info("the fact holds %d sales of extract %s", added.count(), args.extract_id)


def copy(spark: SparkSession, args: Namespace) -> None:
    """Copy tables, by default those of the star, between folders and databases."""
    written = copy_tables(
        open_tables(spark, args.source),
        open_tables(spark, args.destination),
        args.tables,
    )
    log.info("rows written: %s", written)


def check(spark: SparkSession, args: Namespace) -> None:
    """Audit a star's keys and links, and reconcile its reports with the fact."""
    stored = _open_star_schema(spark, args.star)
    _show(audit_keys(stored).orderBy("table_name", "column_name"))
    lost = [
        F.count("*").alias("missing_keys"),
        F.sum("sales_count").alias("sales"),
        F.sum("revenue").alias("revenue"),
    ]
    _show(audit_orphans(stored).groupBy("link").agg(*lost).orderBy("link"))
    _show(reconcile(stored, build_reports(stored)))


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch published records of a report from any target, or entries such as store:7 from a key-value target."""
    if args.report:
        found = open_target(spark, args.target).records(
            _REPORTS[args.report], [int(key) for key in args.keys]
        )
    else:
        found = (
            _open_key_value_target(spark, args.target)
            .look_up(args.keys)
            .select("key", "found", "value")
        )
    found.show(len(args.keys) or 1, truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a table, resuming from its checkpoint."""
    feed = Feed.of_table(
        TableFolder(spark, args.folder),
        STREAM_INPUTS[args.name],
        args.checkpoint,
        args.interval,
    )
    stored = _open_star_schema(spark, args.star or args.folder)
    warehouse = open_warehouse(spark, args.output)
    jobs = {
        "ingest": lambda: ingest_csv_records(feed, warehouse),
        "deduplicate": lambda: deduplicate_sales(feed, warehouse),
        "customers": lambda: maintain_customer_dimension(feed, warehouse),
        "monthly-report": lambda: maintain_monthly_report(feed, warehouse),
        "keys": lambda: resolve_sales_keys(feed, stored, warehouse),
        "store-totals": lambda: serve_store_totals(
            feed, stored, _open_key_value_target(spark, args.output).store
        ),
    }
    jobs[args.name]().awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of Parquet tables, and show its first rows or write all of them."""
    result = QUERIES[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "martwright", epilog=ADDRESSES, formatter_class=RawDescriptionHelpFormatter
    )
    pairs = {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--master", help="Spark's master URL, unless spark-submit gives it"
    )
    parser.add_argument(
        "--conf", help="a Spark setting, which overrides the recommended ones", **pairs
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        job: Callable[[SparkSession, Namespace], None], **positional: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for name, meaning in positional.items():
            sub.add_argument(name, help=meaning)
        return sub

    delivery = "folder of CSV files"
    warehouse = "path of a warehouse"
    raw = "address of the tables that include raw_sales"
    tables = "address of the star's tables"
    option = "an option for the writer of report tables, such as createTableOptions"
    crlf = {"action": "store_true", "help": "accept lines that end in CR LF"}
    command(load, delivery=delivery, warehouse=warehouse).add_argument("--crlf", **crlf)

    sub = command(
        salvage,
        delivery=delivery,
        warehouse=warehouse,
        load_id="a name that no other load has",
    )
    sub.add_argument("--crlf", **crlf)

    sub = command(star, source=raw, star=tables)
    sub.add_argument(
        "--strict",
        action="store_true",
        help="fail on undated sales instead of setting them aside",
    )

    sub = command(publish, star=tables)
    sub.add_argument("targets", nargs="+", help="addresses of targets")
    sub.add_argument("--option", help=option, **pairs)

    sub = command(
        run,
        delivery=delivery,
        warehouse=warehouse,
        star=tables,
        target="address of the target",
    )
    sub.add_argument("--stage", choices=STAGES, help="run only this stage")
    sub.add_argument("--crlf", **crlf)
    sub.add_argument("--option", help=option, **pairs)

    command(
        append,
        source=raw,
        warehouse=warehouse,
        extract_id="a name that no other extract has",
    )

    sub = command(copy, source="address to read", destination="address to write")
    sub.add_argument(
        "--tables",
        nargs="+",
        choices=SCHEMAS,
        default=list(STAR_SCHEMAS),
        metavar="TABLE",
    )

    command(check, star=tables)

    sub = command(lookup, target="address of the target")
    sub.add_argument(
        "keys",
        nargs="*",
        help="entity keys in tables and documents, else positions; none for any record",
    )
    sub.add_argument(
        "--report",
        choices=_REPORTS,
        help="without it, the keys are whole keys of a key-value target",
    )

    sub = command(stream)
    sub.add_argument("name", choices=STREAM_INPUTS)
    sub.add_argument(
        "folder", help="folder of Parquet tables, in one of which files arrive"
    )
    sub.add_argument(
        "output",
        help="path of a warehouse, or for store-totals the address of a key-value target",
    )
    sub.add_argument("checkpoint", help="shared folder for this job's progress")
    sub.add_argument(
        "--interval",
        help="keep running with a batch at this interval, such as '1 minute'",
    )
    sub.add_argument(
        "--star", help="address of the stored dimensions, if they are not in the folder"
    )

    sub = command(query)
    sub.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that 'queries' lists",
    )
    sub.add_argument("folder", help="folder of Parquet tables")
    sub.add_argument("--output", help="new folder for the result, as Parquet")

    commands.add_parser("queries", help="List the named queries.")
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _open_star_schema(spark: SparkSession, address: str) -> Star:
    return Star(open_tables(spark, address))


def _open_key_value_target(spark: SparkSession, address: str) -> KeyValueTarget:
    target = open_target(spark, address)
    if not isinstance(target, KeyValueTarget):
        raise SystemExit(
            "this command needs a key-value target: valkey://HOST/DB or key-values:PATH"
        )
    return target


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)
