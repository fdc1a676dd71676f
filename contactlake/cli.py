"""Command-line entry points for running scheduled jobs and querying the warehouse."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from contactlake import queries
from contactlake.operators.grouping import count_rows
from contactlake.operators.ordering import count_and_preview
from contactlake.operators.profiling import per_table
from contactlake.plans import crm, incremental, quality, refresh
from contactlake.plans.delivery_audit import audit
from contactlake.plans.exploration import FINDINGS_TABLE, explore
from contactlake.plans.ingest import ingest
from contactlake.plans.saved_searches import answer_requests, search_stored
from contactlake.plans.search_table import read_search_table
from contactlake.plans.user_sql import SqlSession, run_sql, stored_tables
from contactlake.schemas import (
    BASE_TABLES,
    FEEDS,
    MAPPING_FEED,
    MAPPING_TABLES,
    TENANTS,
)
from contactlake.session import build_session
from contactlake.sources import files
from contactlake.sources.csv_export import write_csv
from contactlake.sources.delivery import Delivery
from contactlake.sources.jdbc import Database
from contactlake.sources.tables import read_table, table_path
from contactlake.sources.warehouse import Warehouse
from contactlake.streaming.changes import start_search_refresh
from contactlake.streaming.runner import StreamSource


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print a preview of its result, or write the full result if `--output` is set."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("contactlake").setLevel(logging.INFO)
    result = arguments.run(
        SparkSession.getActiveSession() or build_session(), arguments
    )
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(truncate=60)


def _run_refresh(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Rebuild the warehouse from a delivery of CSV files; rerun to resume after a failure."""
    warehouse = Warehouse(spark, arguments.warehouse)
    return refresh.refresh_from_delivery(
        warehouse, arguments.delivery, arguments.seed_into, arguments.allow_empty
    )


def _run_audit(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Audit a delivery's files against the expected datasets without loading it."""
    return audit(Delivery.open(spark, arguments.delivery), arguments.expect)


def _run_explore(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Write a profiling report for a raw delivery without loading it."""
    report = Warehouse(spark, arguments.report)
    explore(Delivery.open(spark, arguments.delivery), report)
    return report.read(FINDINGS_TABLE)


def _run_search(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Count and preview the search rows that match all filters, using the stored indexes."""
    ranges = [
        (field, comparison, float(threshold))
        for field, comparison, threshold in arguments.range
    ]
    snapshot = Warehouse(spark, arguments.warehouse).snapshot()
    matches_df = search_stored(
        snapshot, arguments.contains, ranges, arguments.crm, arguments.text
    )
    return (
        matches_df
        if arguments.output
        else count_and_preview(matches_df.drop("document"))
    )


def _run_saved_searches(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the saved searches in a folder's `search_requests` table."""
    snapshot = Warehouse(spark, arguments.warehouse).snapshot()
    return answer_requests(
        snapshot, read_table(spark, arguments.data_dir, "search_requests")
    )


def _run_sql(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a query, DESCRIBE, EXPLAIN or SHOW against the warehouse tables."""
    tables = stored_tables(Warehouse(spark, arguments.warehouse).snapshot())
    return run_sql(spark, tables, arguments.query, dict(arguments.parameter))


def _run_sql_session(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run read-only statements in order and show each one's row count and preview, or its error."""
    tables = stored_tables(Warehouse(spark, arguments.warehouse).snapshot())
    return SqlSession(spark, tables).run_all(arguments.statements)


def _run_merge(spark: SparkSession, arguments: Namespace) -> None:
    """Apply the change feeds found in a folder to the warehouse."""
    known_feeds = [*FEEDS.values(), MAPPING_FEED]
    available_feeds = [
        feed
        for feed in known_feeds
        if files.exists(spark, table_path(arguments.data_dir, feed))
    ]
    if not available_feeds:
        raise FileNotFoundError(
            f"{arguments.data_dir} holds none of the tables {known_feeds}"
        )
    feeds = incremental.read_feeds(spark, arguments.data_dir, available_feeds)
    update = incremental.apply_changes(Warehouse(spark, arguments.warehouse), feeds)
    for tenant in TENANTS if arguments.export_changes else ():
        crm.export_changes(update, tenant, arguments.export_changes)


def _run_upsert(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Upsert a partial delivery of entities or mappings into the warehouse and count keys by status."""
    datasets = ["entities", *MAPPING_TABLES]
    delivery = Delivery.open(spark, arguments.delivery, datasets)
    ingested = {
        name: ingest(delivery, name) for name in datasets if delivery.columns(name)
    }
    if not ingested:
        raise FileNotFoundError(
            f"{arguments.delivery} holds no readable file of {datasets}"
        )
    statuses = incremental.upsert(
        Warehouse(spark, arguments.warehouse), ingested, arguments.as_of
    )
    return per_table(statuses, lambda df: count_rows(df, ["status"], "key_count"))


def _run_change_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Stream contact change files from a folder into the warehouse."""
    source = StreamSource(arguments.inbox, arguments.interval)
    start_search_refresh(
        Warehouse(spark, arguments.warehouse), source
    ).awaitTermination()


def _run_compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact merged changes into their tables and print the obsolete folders."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for folder in incremental.compact(warehouse):
        print(f"{warehouse.root}/{folder}")


def _run_load_database(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Overwrite the base tables in a relational database from the warehouse, then read them back and report metrics."""
    tables = Warehouse(spark, arguments.warehouse).snapshot().read_all(BASE_TABLES)
    return refresh.load_database(
        spark, tables, Database(arguments.jdbc_url, dict(arguments.property))
    )


def _run_validate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Split the stored contacts and entities into accepted and quarantined tables, and count failures by problem."""
    warehouse = Warehouse(spark, arguments.warehouse)
    contacts, entities = (
        warehouse.snapshot().read_all(["contacts", "entities"]).values()
    )
    checked = {
        "contacts": quality.check_contacts(contacts, entities),
        "entities": quality.check_entities(entities),
    }
    quarantined = {
        name: quality.quarantine_invalid_rows(warehouse, name, df)
        for name, df in checked.items()
    }
    return per_table(
        quarantined,
        lambda df: count_rows(
            df.selectExpr("explode(problems) AS problem"), ["problem"]
        ),
    )


def _run_export_csv(spark: SparkSession, arguments: Namespace) -> None:
    """Write a stored base table to a new folder of CSV files."""
    folder = arguments.folder
    if arguments.numbered:
        folder = next(
            path
            for number in count(1)
            if not files.exists(spark, path := f"{folder}/{number:06d}")
        )
    write_csv(Warehouse(spark, arguments.warehouse).read(arguments.table), folder)
    print(folder)


def _run_export_tenants(spark: SparkSession, arguments: Namespace) -> None:
    """Export the contacts of each tenant's accounts to a separate subfolder."""
    search_df = read_search_table(Warehouse(spark, arguments.warehouse).snapshot())
    for tenant in TENANTS:
        crm.export_contacts(search_df, tenant, arguments.folder)


def _run_query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a predefined query against a folder of raw Parquet tables."""
    return queries.catalog()[arguments.name](spark, arguments.data_dir)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="contactlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for positional in positionals:
            subparser.add_argument(positional)
        if handler.__annotations__["return"] is DataFrame:
            subparser.add_argument(
                "--output",
                metavar="FOLDER",
                help="write the whole result to a new Parquet folder",
            )
        return subparser

    refresh_parser = add_command("refresh", _run_refresh, "warehouse", "delivery")
    refresh_parser.add_argument(
        "--seed-into",
        metavar="FOLDER",
        help="give empty mappings placeholder ids, saved there",
    )
    refresh_parser.add_argument(
        "--allow-empty",
        action="store_true",
        help="publish even without contacts or places",
    )
    audit_parser = add_command("audit", _run_audit, "delivery")
    audit_parser.add_argument(
        "--expect", nargs="+", default=BASE_TABLES, metavar="DATASET"
    )
    add_command("explore", _run_explore, "report", "delivery")
    search_parser = add_command("search", _run_search, "warehouse")
    search_parser.add_argument(
        "--contains", nargs=2, action="append", default=[], metavar=("FIELD", "TERM")
    )
    search_parser.add_argument(
        "--range",
        nargs=3,
        action="append",
        default=[],
        metavar=("FIELD", "COMPARISON", "NUMBER"),
    )
    search_parser.add_argument(
        "--crm", metavar="TENANT", help="a tenant's name, or 'all' for any"
    )
    search_parser.add_argument("--text", metavar="WORDS", help="full-text search")
    add_command("answer", _run_saved_searches, "warehouse", "data_dir")
    sql_parser = add_command("sql", _run_sql, "warehouse", "query")
    sql_parser.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add_command("session", _run_sql_session, "warehouse").add_argument(
        "statements", nargs="+"
    )
    merge_parser = add_command("merge", _run_merge, "warehouse", "data_dir")
    merge_parser.add_argument(
        "--export-changes",
        metavar="FOLDER",
        help="tell each tenant there what to change in its CRM",
    )
    upsert_parser = add_command("upsert", _run_upsert, "warehouse", "delivery")
    upsert_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        required=True,
        help="when it was drawn; ISO 8601, UTC by default",
    )
    follow_parser = add_command("follow", _run_change_stream, "warehouse", "inbox")
    follow_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop once the folder is worked off",
    )
    add_command("compact", _run_compact, "warehouse")
    add_command("validate", _run_validate, "warehouse")
    load_parser = add_command(
        "load-database", _run_load_database, "warehouse", "jdbc_url"
    )
    load_parser.add_argument(
        "--property", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    export_parser = add_command(
        "export-csv", _run_export_csv, "warehouse", "table", "folder"
    )
    export_parser.add_argument(
        "--numbered",
        action="store_true",
        help="write to the folder's next numbered subfolder",
    )
    add_command("export-tenants", _run_export_tenants, "warehouse", "folder")
    catalog = queries.catalog()
    query_parser = add_command("query", _run_query, "data_dir")
    query_parser.add_argument("name", choices=catalog, metavar="name")
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {query.__doc__}" for name, query in catalog.items()
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser
