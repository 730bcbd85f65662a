"""Streaming jobs. Each produces the same result as its batch counterpart, regardless of micro-batch boundaries.

Purchases may arrive months late and still count, so no job sets a watermark and state never expires. Account cleaning
and deduplication use Spark's state store. The jobs that link purchases to accounts aggregate and link each micro-batch
with the batch operators, which handle skewed name keys, and their stored aggregates are their only state. Every
micro-batch is merged into the affected partitions, so a published table is the complete result for the input so far.

Accounts are checkpointed when a job starts, so all its micro-batches see the same snapshot. ``interval`` is the
trigger interval; see ``write_stream``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendlink.functions.expressions import aliased_columns
from spendlink.matching.blocks import get_linkable_accounts
from spendlink.matching.resolve import attach_account_id
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.operators import marts, trends
from spendlink.operators.accounts import clean_accounts
from spendlink.operators.enrichment import (
    NAME_KEYS,
    CleanNameLinker,
    enrich_from_links,
    roll_up,
    stage_transactions,
)
from spendlink.plans.incremental import extend_name_links
from spendlink.schemas import PURCHASES
from spendlink.sources.checkpoints import checkpoint
from spendlink.sources.sinks import KeyedTable
from spendlink.sources.warehouse import Update, View, Warehouse
from spendlink.streaming.sink import write_stream

MATCHED_ARRIVALS = "matched_arrivals"
DISTINCT_PURCHASES = "distinct_purchases"
LIFECYCLE = "live_merchants"
CONVERSIONS = "live_conversions"

ACCOUNTS = KeyedTable("live_accounts", "company_name", clean_accounts)
PENETRATION = KeyedTable(
    "live_penetration", "transaction_month", marts.merge_penetration
)
MERCHANTS = KeyedTable(
    "merchant_totals", "merchant_domain, merchant_name", marts.merge_merchant_summaries
)
DOMAIN_FIRSTS = KeyedTable(
    "domain_firsts", "merchant_domain", trends.merge_domain_firsts
)
SPELLS = KeyedTable("live_spells", "merchant_domain", trends.join_spells)


def _stage_and_prune_columns(transactions: DataFrame, *columns: str) -> DataFrame:
    """Stage transactions and prune columns explicitly, since pruning in a micro-batch is not pushed to the scan."""
    return stage_transactions(transactions).select(
        *NAME_KEYS, "txn_date", "spend", *columns
    )


def keep_accounts_clean(
    raw_accounts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the most complete record seen so far for each company into ``ACCOUNTS``."""
    return write_stream(
        clean_accounts(raw_accounts),
        warehouse,
        ACCOUNTS.name,
        ACCOUNTS.add,
        interval,
        "update",
    )


def drop_resent_purchases(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated purchases to ``DISTINCT_PURCHASES``. A redelivery with any corrected value counts as new."""

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        update.append(DISTINCT_PURCHASES, batch_df.filter("is_new").drop("is_new"))

    # Unlike streaming ``dropDuplicates``, an aggregation combines rows before the shuffle, so a heavily duplicated
    # purchase does not cause skew. ``current_timestamp()`` is the micro-batch timestamp, which is stable on replay.
    timestamped_df = transactions.selectExpr(
        *PURCHASES.names, "current_timestamp() AS batch_time"
    )
    deduped_df = timestamped_df.groupBy(*PURCHASES.names).agg(
        *aliased_columns(is_new="min(batch_time) = max(batch_time)")
    )
    return write_stream(
        deduped_df, warehouse, DISTINCT_PURCHASES, write_batch, interval, "update"
    )


def match_arrivals(
    transactions: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append each transaction to ``MATCHED_ARRIVALS`` with the ``crm_id`` and ``score`` of its fuzzy name match.

    Links are persisted in the warehouse, so each micro-batch matches only previously unseen names, using a company
    index that is also stored there.
    """
    companies = checkpoint(get_linkable_accounts(accounts))

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        links = extend_name_links(update, batch_df, companies, settings).filter(
            "crm_id IS NOT NULL"
        )
        update.append(
            MATCHED_ARRIVALS, attach_account_id(batch_df, links, ("crm_id", "score"))
        )

    return write_stream(
        transactions, warehouse, MATCHED_ARRIVALS, write_batch, interval
    )


def track_penetration(
    transactions: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the penetration mart in ``PENETRATION``."""
    linker = CleanNameLinker(checkpoint(accounts), ["crm_id"])

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        enriched_df = enrich_from_links(
            batch_df, linker.link(batch_df.select(*NAME_KEYS).distinct()), ["crm_id"]
        )
        PENETRATION.add(update, marts.ownership_penetration(enriched_df))

    staged_df = _stage_and_prune_columns(
        transactions, "merchant_category", "transaction_region"
    )
    return write_stream(staged_df, warehouse, PENETRATION.name, write_batch, interval)


def track_merchants(
    transactions: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Incrementally maintain the lifecycle mart in ``LIFECYCLE``. ``as_of`` defaults to the date at query time."""
    linker = CleanNameLinker(checkpoint(accounts), ["crm_id", "account_owner"])

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        MERCHANTS.add(
            update,
            marts.merchant_summary(linker.link(marts.roll_up_by_merchant(batch_df))),
        )
        update.define(
            LIFECYCLE, View(MERCHANTS.name, ["*", *marts.recency_exprs(as_of)])
        )

    staged_df = _stage_and_prune_columns(
        transactions, "merchant_domain", "merchant_category"
    )
    return write_stream(staged_df, warehouse, LIFECYCLE, write_batch, interval)


def track_conversions(
    transactions: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each converted domain's first and first managed purchase in ``CONVERSIONS``. Late data updates both."""
    linker = CleanNameLinker(
        checkpoint(accounts), ["crm_id", "company_name", "account_owner"]
    )

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        DOMAIN_FIRSTS.add(
            update,
            trends.domain_first_purchases(
                linker.link(roll_up(batch_df, "merchant_domain"))
            ),
        )
        update.define(
            CONVERSIONS,
            View(DOMAIN_FIRSTS.name, condition="first_managed_date IS NOT NULL"),
        )

    return write_stream(
        _stage_and_prune_columns(transactions, "merchant_domain"),
        warehouse,
        CONVERSIONS,
        write_batch,
        interval,
    )


def track_activity_spells(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each domain's activity sessions in ``SPELLS``. A late-arriving row may merge two sessions."""

    def write_batch(update: Update, batch_df: DataFrame) -> None:
        SPELLS.add(update, trends.sessionize_activity(batch_df))

    purchases = transactions.select("merchant_domain", "txn_date", "spend")
    return write_stream(purchases, warehouse, SPELLS.name, write_batch, interval)
