"""The command line: ``python -m spendlink``, or this file under ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlink.matching.pretrained import pretrained_encoder, pretrained_scorer
from spendlink.matching.settings import MatchSettings
from spendlink.matching.vectors import (
    STORED_DIMENSIONS,
    VectorSource,
    get_latest_valid_vectors,
)
from spendlink.operators.marts import MARTS
from spendlink.plans import (
    backfill,
    corrections,
    deliveries,
    incremental,
    loads,
    publication,
    refresh,
    whole_flow,
)
from spendlink.plans.drifting_loads import append_load
from spendlink.plans.vector_store import VectorStore
from spendlink.queries.catalog import discover_queries
from spendlink.schemas import (
    ACCOUNT_CHANGES,
    MATCH_REVIEWS,
    NAME_VECTORS,
    PURCHASES,
    RAW_ACCOUNTS,
    TRANSACTIONS,
)
from spendlink.session import build_session
from spendlink.sources.evolution import LossyChange
from spendlink.sources.tables import read_source, read_stream
from spendlink.sources.warehouse import Warehouse
from spendlink.streaming import jobs

_SOURCES = "database.table, Parquet or *.csv"
_FEEDS_BY_NAME = {
    "accounts": loads.ACCOUNT_FEED,
    "transactions": loads.TRANSACTION_FEED,
}
_MATCHING_STREAM_JOBS = {
    "match": jobs.match_arrivals,
    "penetration": jobs.track_penetration,
    "merchants": jobs.track_merchants,
    "conversions": jobs.track_conversions,
}
_BASIC_STREAM_JOBS = {
    "accounts": jobs.keep_accounts_clean,
    "dedup": jobs.drop_resent_purchases,
    "spells": jobs.track_activity_spells,
}


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    databases = dict.fromkeys(MARTS, args.marts_database or args.database)
    databases |= dict.fromkeys(
        publication.STAGING_VIEWS, args.staging_database or args.database
    )
    return Warehouse(spark, args.warehouse, args.database, databases)


def _read_raw_accounts(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.accounts:
        return read_source(warehouse.spark, args.accounts, RAW_ACCOUNTS)
    return warehouse.read(loads.ACCOUNT_FEED.table)


def _read_transactions(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.transactions:
        return read_source(warehouse.spark, args.transactions, PURCHASES)
    return warehouse.read(loads.TRANSACTION_FEED.table)


def _build_match_options(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    vectors: VectorSource | None = None
    if args.vectors:
        vectors = get_latest_valid_vectors(
            read_source(warehouse.spark, args.vectors, NAME_VECTORS), args.vector_length
        )
    elif args.encoder:
        vectors = VectorStore(
            warehouse, args.encoder, pretrained_encoder(args.encoder)
        ).as_encoder()
    return {
        "vectors": vectors,
        "settings": MatchSettings(
            **{field.name: getattr(args, field.name) for field in fields(MatchSettings)}
        ),
        "scorer": pretrained_scorer(args.scorer) if args.scorer else None,
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new CSV files of a folder into a raw table."""
    loads.load_folder(
        _build_warehouse(spark, args), _FEEDS_BY_NAME[args.feed], args.folder
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, key and publish the CRM accounts."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.update() as update:
        refresh.write_accounts(update, _read_raw_accounts(warehouse, args))


def _match(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give every transaction the id of its published account."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.update() as update:
        sources = _read_transactions(warehouse, args), update.before.read(
            refresh.ACCOUNTS_TABLE
        )
        refresh.write_matches(
            update,
            *sources,
            by_month=args.by_month,
            **_build_match_options(warehouse, args),
        )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match a range of stored months again, against the published accounts."""
    warehouse = _build_warehouse(spark, args)
    accounts = warehouse.read(refresh.ACCOUNTS_TABLE)
    backfill.backfill_months(
        warehouse,
        accounts,
        args.first,
        args.last,
        **_build_match_options(warehouse, args),
    )


def _marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build marts from the matched transactions."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.update() as update:
        sources = (
            update.before.read(table)
            for table in (refresh.MATCHED_TABLE, refresh.ACCOUNTS_TABLE)
        )
        refresh.write_marts(update, *sources, args.as_of, args.only)
    publication.publish_staging_views(warehouse)
    refresh.mart_totals(update.preview()).show(truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, match and build the marts, continuing a stopped refresh."""
    warehouse = _build_warehouse(spark, args)
    sources = _read_raw_accounts(warehouse, args), _read_transactions(warehouse, args)
    options = _build_match_options(warehouse, args) | {"by_month": args.by_month}
    published = refresh.full_refresh(
        warehouse, *sources, as_of=args.as_of, resume=not args.restart, **options
    )
    publication.publish_staging_views(warehouse)
    refresh.control_totals(published).show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new CSV files of two folders, refresh everything, and publish the dashboards."""
    warehouse = _build_warehouse(spark, args)
    accounts, transactions = (
        whole_flow.Intake(
            read_source(spark, history, schema) if history else None, files
        )
        for history, schema, files in (
            (args.account_history, RAW_ACCOUNTS, args.account_files),
            (args.transaction_history, PURCHASES, args.transaction_files),
        )
    )
    options = _build_match_options(warehouse, args)
    published = whole_flow.run_pipeline(
        warehouse, accounts, transactions, as_of=args.as_of, **options
    )
    published.read("executive_dashboard").show(vertical=True)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a numbered load of Parquet files to a table, widening its columns and types as far as needed."""
    rows = spark.read.parquet(args.source, mergeSchema=True)
    if conflicts := append_load(
        _build_warehouse(spark, args), args.table, args.load_no, rows
    ):
        raise SystemExit(str(LossyChange(conflicts)))


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Name all published tables and views in the catalog, with their partitions and statistics."""
    _build_warehouse(spark, args).register()


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge CRM edits into the published accounts."""
    incremental.upsert_accounts(
        _build_warehouse(spark, args),
        None,
        read_source(spark, args.changes, ACCOUNT_CHANGES),
    )


def _review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match again, with people's verdicts overruling the matcher."""
    warehouse = _build_warehouse(spark, args)
    sources = _read_transactions(warehouse, args), warehouse.read(
        refresh.ACCOUNTS_TABLE
    )
    reviews = read_source(spark, args.reviews, MATCH_REVIEWS)
    links = corrections.apply_match_reviews(
        warehouse, *sources, reviews, **_build_match_options(warehouse, args)
    )
    links.groupBy("outcome").count().show()


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry CRM edits and corrected purchases into the marts, and publish the rows that differ."""
    warehouse = _build_warehouse(spark, args)
    sources = _read_transactions(warehouse, args), read_source(
        spark, args.changes, ACCOUNT_CHANGES
    )
    differences = corrections.restate_marts(
        warehouse, *sources, as_of=args.as_of, **_build_match_options(warehouse, args)
    )
    differences.groupBy("mart", "row_change").count().show(truncate=False)


def _dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every dashboard table from the current marts."""
    published = deliveries.publish_dashboards(_build_warehouse(spark, args), args.as_of)
    published.read("executive_dashboard").show(vertical=True)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write published tables as CSV files and print where they are."""
    warehouse = _build_warehouse(spark, args)
    published = warehouse.snapshot()
    if args.to:
        deliveries.export_csv_to(
            args.to, {table: published.read(table) for table in args.tables}
        )
        return
    datasets = {f"{table}_csv": published.read(table) for table in args.tables}
    exported = deliveries.export_csv(warehouse, datasets)
    for name in datasets:
        print(*exported.paths(name))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from a folder that Parquet files arrive in."""
    warehouse = _build_warehouse(spark, args)
    arrivals = read_stream(
        spark, args.folder, RAW_ACCOUNTS if args.job == "accounts" else TRANSACTIONS
    )
    accounts = (
        [warehouse.read(refresh.ACCOUNTS_TABLE)]
        if args.job in _MATCHING_STREAM_JOBS
        else []
    )
    (_MATCHING_STREAM_JOBS | _BASIC_STREAM_JOBS)[args.job](
        arrivals, *accounts, warehouse, args.interval
    ).awaitTermination()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a published table, or list the tables and the folders no longer in use."""
    warehouse = _build_warehouse(spark, args)
    if args.table:
        warehouse.read(args.table).show(truncate=False)
    else:
        unused = (f"unused: {folder}" for folder in warehouse.unused_folders())
        print(*sorted(warehouse.snapshot().tables), *unused, sep="\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of source tables."""
    result = discover_queries()[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    stored, accounts, traded, matching, monthly, dated = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    stored.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    stored.add_argument(
        "--database", help="catalog database in which to name each table"
    )
    stored.add_argument(
        "--staging-database", help="another database for the staging views"
    )
    stored.add_argument("--marts-database", help="another database for the marts")
    accounts.add_argument(
        "--accounts", help=f"raw CRM records: {_SOURCES} (default: the loaded ones)"
    )
    dated.add_argument(
        "--as-of", type=date.fromisoformat, help="report date (default: today)"
    )
    traded.add_argument("--transactions", help=f"{_SOURCES} (default: the loaded ones)")
    monthly.add_argument(
        "--by-month",
        action="store_true",
        help="store the matched table by month from now on",
    )
    vectors = matching.add_mutually_exclusive_group()
    vectors.add_argument(
        "--vectors", help="stored name vectors: database.table or Parquet"
    )
    vectors.add_argument(
        "--encoder",
        help="pretrained encoder, whose vectors are kept (default: character trigrams)",
    )
    matching.add_argument(
        "--vector-length",
        type=int,
        default=STORED_DIMENSIONS,
        help="length of a stored vector",
    )
    matching.add_argument(
        "--scorer", help="pretrained pair scorer (default: the cosine)"
    )
    for field in fields(MatchSettings):
        kind = (
            {"action": argparse.BooleanOptionalAction}
            if field.type is bool
            else {"type": field.type}
        )
        option = "--" + field.name.replace("_", "-")
        matching.add_argument(
            option, default=field.default, help="(default: %(default)s)", **kind
        )

    parser = argparse.ArgumentParser(
        prog="spendlink", description="Link transactions to CRM accounts and report."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser, **layout
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__, **layout
        )
        added.set_defaults(run=run)
        return added

    load = command(_load, stored)
    load.add_argument("feed", choices=_FEEDS_BY_NAME)
    load.add_argument("folder")
    full = command(_refresh, stored, accounts, traded, matching, monthly, dated)
    full.add_argument(
        "--restart",
        action="store_true",
        help="redo the finished stages of a stopped refresh too",
    )
    whole = command(_run, stored, matching, dated)
    for kind in ("account", "transaction"):
        whole.add_argument(f"{kind}_files", help="folder of CSV files")
        whole.add_argument(
            f"--{kind}-history", help=f"earlier records, copied in once: {_SOURCES}"
        )
    append = command(_append, stored)
    append.add_argument("table")
    append.add_argument("load_no", type=int)
    append.add_argument("source")
    command(_clean, stored, accounts)
    command(_match, stored, traded, matching, monthly)
    months = command(_backfill, stored, matching)
    for end in ("first", "last"):
        months.add_argument(
            end,
            type=lambda month: date.fromisoformat(f"{month}-01"),
            help="such as 2025-03",
        )
    command(_marts, stored, dated).add_argument(
        "--only", nargs="+", choices=MARTS, default=MARTS
    )
    command(_upsert, stored).add_argument("changes", help=_SOURCES)
    command(_review, stored, traded, matching).add_argument("reviews", help=_SOURCES)
    command(_restate, stored, traded, matching, dated).add_argument(
        "changes", help=_SOURCES
    )
    command(_dashboards, stored, dated)
    export = command(_export, stored)
    export.add_argument(
        "tables", nargs="*", default=[refresh.ACCOUNTS_TABLE, refresh.MATCHED_TABLE]
    )
    export.add_argument(
        "--to",
        help="folder that gets a new subfolder per table (default: inside the warehouse)",
    )
    stream = command(_stream, stored)
    stream.add_argument("job", choices=[*_BASIC_STREAM_JOBS, *_MATCHING_STREAM_JOBS])
    stream.add_argument("folder")
    stream.add_argument(
        "--interval", help='such as "1 minute" (default: catch up once and end)'
    )
    command(_register, stored)
    command(_show, stored).add_argument("table", nargs="?")
    listing = "\n".join(
        f"  {name}: {query.__doc__}" for name, query in discover_queries().items()
    )
    query = command(
        _query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("folder")
    query.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendlink").setLevel(logging.INFO)
    args.run(build_session(), args)


if __name__ == "__main__":
    main()
