"""Tests that the sort-merge join of transactions and links sorts on the most selective join key first."""

from spendlink.matching.resolve import attach_account_id
from tests.helpers import broadcast_threshold, create_df, plan_of, collect_sorted


def test_transactions_are_sorted_by_name_before_market(spark):
    purchases = [
        ("m", "Velmo", 1),
        ("N", "Velmo", 2),
        (None, "Velmo", 3),
        ("M", None, 4),
    ]
    transactions = create_df(
        spark, "market string, merchant_name string, spend long", purchases
    )
    links = create_df(
        spark,
        "market string, merchant_name string, crm_id string",
        [("M", "Velmo", "a")],
    )
    with broadcast_threshold(spark, 0):
        matched = attach_account_id(transactions, links)
        assert "SortMergeJoin [merchant_name" in plan_of(matched)
        assert matched.columns == [*transactions.columns, "crm_id"]
        assert collect_sorted(matched, "spend", "crm_id") == [
            (1, "a"),
            (2, None),
            (3, None),
            (4, None),
        ]
