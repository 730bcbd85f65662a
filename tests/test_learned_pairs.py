"""The learned matcher shuffles candidate pairs once, and its scores match the pair scorer's."""

import re

from spendlink.learning import name_pairs
from tests.helpers import create_df, plan_of, collect_sorted
from tests.test_vector_match import make_search_inputs


def test_shuffles_pairs_by_name_only_and_selects_most_probable_match(spark, tmp_path):
    labeled_pairs = [
        ("VELMO AIR", "Velmo Air", True),
        ("QRN FDS", "Quarn Foods", True),
        ("Velmo Air", "Orba Cabs", False),
    ]
    reviews = create_df(
        spark,
        "merchant_name string, company_name string, is_match boolean",
        labeled_pairs,
    )
    model = name_pairs.train_pair_scorer(reviews, str(tmp_path / "model"))
    merchants = dict.fromkeys(["VELMO AIR", "ORB CBS", "Q", "***"], [1, 0])
    companies = dict.fromkeys(["Velmo Air", "Velmo Foods", "Orba Cabs"], [1, 0])
    names, accounts, vectors = make_search_inputs(spark, merchants, companies)
    pairs = name_pairs.generate_candidate_pairs(names, accounts, vectors)
    plan = plan_of(pairs)
    assert not re.search(
        r"Exchange hashpartitioning\(market\S+ merchant_name\S+ company_name", plan
    )

    scored_pairs = collect_sorted(
        name_pairs.score_pairs(pairs, model),
        "merchant_name",
        "company_name",
        "match_probability",
    )
    expected = [
        max((row for row in scored_pairs if row[0] == name), key=lambda row: row[2])
        for name in sorted(merchants)
    ]
    links = name_pairs.learned_name_match(
        names, accounts, pairs, model, min_probability=0
    )
    assert (
        collect_sorted(links, "merchant_name", "company_name", "match_probability")
        == expected
    )
