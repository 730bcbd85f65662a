"""Tests that a letter bucket is split only when the candidate pairs saved outweigh the index entries added."""

import random

from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import CompanyIndex, block_candidates
from tests.helpers import collect_sorted, sides
from tests.test_spelling_match import near_misses


def test_small_groups_of_similar_companies_do_not_inflate_entries_per_company(spark):
    # The chain and branch names are synthetic.
    rng = random.Random(0)
    chains = ["".join(rng.choices("aeiourstlnmdkbp", k=20)) for _ in range(10)]

    def entries_per_company(num_branches: int) -> float:
        companies = [
            f"{chain} {branch}" for chain in chains for branch in range(num_branches)
        ]
        index = CompanyIndex.build(
            sides(spark, chains, companies)[1], Tolerance.for_score(90)
        )
        return index.entries.size.rows / len(companies)

    assert entries_per_company(10) < 1.25 * entries_per_company(1)


def test_unsplit_buckets_preserve_all_candidates(spark):
    input_dfs = sides(spark, *near_misses()[:2])
    tolerance = Tolerance.for_score(90)
    unsplit_pairs, split_pairs = (
        set(collect_sorted(block_candidates(*input_dfs, tol)))
        for tol in (tolerance, tolerance.finely_split())
    )
    assert split_pairs and split_pairs <= unsplit_pairs
