"""The exact kNN join replicates a market's companies to only a few tiles."""

import numpy as np

from spendlink.matching import neighbors
from tests.helpers import collect_sorted
from tests.test_cell_search import key_by_name
from tests.test_vector_match import make_search_inputs


def test_replicated_company_rows_do_not_exceed_merchant_count_in_mid_sized_market(
    spark, monkeypatch
):
    companies = np.random.default_rng(0).standard_normal((6_000, 8))
    merchants = np.tile(companies, (2, 1))
    shuffled_dfs = []
    original_spread = neighbors.spread
    monkeypatch.setattr(
        neighbors,
        "spread",
        lambda df, *keys: shuffled_dfs.append(df) or original_spread(df, *keys),
    )
    neighbors_df = neighbors.knn_join(
        *make_search_inputs(
            spark, key_by_name("m", merchants), key_by_name("c", companies)
        ),
        k=1,
    )
    expected = sorted(
        (f"m{n:04d}", f"c{n % len(companies):04d}") for n in range(len(merchants))
    )
    assert collect_sorted(neighbors_df, "merchant_name", "company_name") == expected
    assert shuffled_dfs[0].filter("is_company").count() == len(merchants)
