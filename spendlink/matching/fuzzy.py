"""The first matching pass: link names by fuzzy string similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from spendlink.matching.blocks import COMPANY_KEY, NAME_FIRST_KEY, PAIR_KEY
from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import CompanyIndex, block_candidates
from spendlink.matching.pairs import score_fuzzy, validate_pairs
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.operators.ordering import first_row_per_group


def fuzzy_match(
    names: DataFrame,
    companies: DataFrame | CompanyIndex,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Link each name to the highest-scoring company in its market, if it meets the threshold and passes validation.

    Candidates are ranked on the raw names, with ties broken by ascending company name. If the top candidate fails
    validation, the name stays unlinked; the next-best is not tried. The result equals an all-pairs comparison.
    ``companies`` may be a ``CompanyIndex`` built for the same threshold.
    """
    tolerance = Tolerance.for_score(settings.fuzzy_threshold)
    if isinstance(companies, DataFrame):
        return _select_best_links(
            block_candidates(
                names, companies.select(*COMPANY_KEY, "crm_id"), tolerance
            ),
            settings,
        )
    if companies.tolerance != tolerance:
        raise ValueError("The companies were indexed for another fuzzy_threshold")
    return _select_best_links(companies.candidates(names), settings)


def approx_fuzzy_match(
    names: DataFrame, companies: DataFrame, settings: MatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate ``fuzzy_match`` with stricter blocking. Scores are exact, but a few badly misspelled names are missed."""
    tolerance = Tolerance.for_score(settings.fuzzy_threshold).narrowed()
    return _select_best_links(
        block_candidates(names, companies.select(*COMPANY_KEY, "crm_id"), tolerance),
        settings,
    )


def _select_best_links(candidates: DataFrame, settings: MatchSettings) -> DataFrame:
    qualifying = (
        score_fuzzy(candidates)
        .filter(f"score >= {settings.fuzzy_threshold}D")
        .select(*PAIR_KEY, "crm_id", "score")
    )
    best_matches = first_row_per_group(
        qualifying, NAME_FIRST_KEY, [desc("score"), "company_name"]
    )
    return (
        validate_pairs(best_matches, jaccard=settings.jaccard_threshold)
        .filter("is_valid")
        .select(*qualifying.columns)
    )
