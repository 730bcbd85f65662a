"""Tests for joining transactions to a link table that is too large to broadcast."""

import pytest

from spendlink.matching.resolve import attach_account_id
from tests.helpers import (
    broadcast_threshold,
    create_df,
    plan_of,
    collect_sorted,
    session_settings,
)


def make_purchases_and_links(spark) -> tuple:
    """Return transactions, links for one in five merchant names, and the expected ``(txn_id, crm_id)`` pairs."""
    shop_numbers = [*range(1_000), *[5] * 50]
    purchases = [("m", f"Shop {n}") for n in shop_numbers] + [
        ("N", "Shop 5"),
        (None, "Shop 5"),
        ("M", None),
    ]
    expected_ids = [None if n % 5 else f"id {n}" for n in shop_numbers] + [None] * 3
    links = [("M", f"Shop {n}", f"id {n}") for n in range(0, 1_000, 5)]
    return (
        create_df(
            spark,
            "txn_id long, market string, merchant_name string",
            [(n, *p) for n, p in enumerate(purchases)],
        ),
        create_df(spark, "market string, merchant_name string, crm_id string", links),
        list(enumerate(expected_ids)),
    )


@pytest.mark.parametrize("hot_key_rows", ["20", "1000"])
def test_uses_shuffled_hash_join_when_link_partitions_fit_in_memory(
    spark, hot_key_rows
):
    transactions, links, expected = make_purchases_and_links(spark)
    conf = {"spendlink.partition_bytes": "1000", "spendlink.hot_key_rows": hot_key_rows}
    with broadcast_threshold(spark, 4_000), session_settings(spark, conf):
        matched = attach_account_id(transactions, links)
        assert "ShuffledHashJoin" in plan_of(matched)
        assert "Sort" not in plan_of(matched)
        assert collect_sorted(matched, "txn_id", "crm_id") == expected
