"""Persist the company fuzzy-match index in a warehouse to avoid rebuilding it for each batch of names."""

import logging

from pyspark.sql import DataFrame

from spendlink import __version__
from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import CompanyIndex, SizedTable
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.operators.joins import Size
from spendlink.sources.warehouse import Update

INDEX_NAME = "company_index"
INDEX_TABLES = {
    part: f"{INDEX_NAME}_{part}" for part in ("companies", "frequencies", "entries")
}

_log = logging.getLogger(__name__)


def get_or_build_company_index(
    update: Update, companies: DataFrame, settings: MatchSettings = DEFAULT_SETTINGS
) -> CompanyIndex:
    """Return the stored index for ``companies``, or build one and publish it with the update.

    The index is rebuilt whenever a company, the fuzzy threshold or the library version changes. Detecting a change
    takes one checksum over the companies, without a shuffle.
    """
    tolerance = Tolerance.for_score(settings.fuzzy_threshold)
    snapshot = update.preview()
    fingerprint = repr(
        (
            __version__,
            tolerance,
            *companies.selectExpr("count(*)", "bit_xor(xxhash64(*))").first(),
        )
    )
    metadata = snapshot.notes.get(INDEX_NAME, {})
    if metadata.get("stamp") == fingerprint:
        parts = {
            part: SizedTable(snapshot.read(table), Size(*metadata[part]))
            for part, table in INDEX_TABLES.items()
        }
        return CompanyIndex(tolerance, **parts)
    _log.info("Indexing the companies")
    index = CompanyIndex.build(companies, tolerance)
    update.replace_all(
        {table: getattr(index, part).rows for part, table in INDEX_TABLES.items()}
    )
    update.notes[INDEX_NAME] = {"stamp": fingerprint} | {
        part: getattr(index, part).size for part in INDEX_TABLES
    }
    return index
