"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle every distinct value."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from spendlink.functions.dates import month_start
from spendlink.functions.expressions import aliased_columns
from spendlink.operators.enrichment import IS_UNMANAGED
from spendlink.operators.presentation import union_all

_SKETCH_KEYS = ("transaction_month", "transaction_region")

# Number of intermediate groups used to merge per-partition sketches before the final merge.
_MERGE_GROUPS = 256


def build_merchant_sketches(enriched: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Build HyperLogLog sketches of managed accounts and unmanaged merchant names per month and region.

    The default precision has a standard error of about 1%. Values are hashed first, as sketches ignore empty strings.
    """

    def build_sketch_expr(column: str, condition: str) -> str:
        return f"hll_sketch_agg(IF({column} IS NOT NULL AND {condition}, xxhash64({column}), NULL), {precision_bits})"

    return enriched.groupBy(
        *aliased_columns(transaction_month=month_start("txn_date")),
        "transaction_region",
    ).agg(
        *aliased_columns(
            transaction_rows="count(*)",
            managed_sketch=build_sketch_expr("crm_id", "true"),
            unmanaged_sketch=build_sketch_expr("merchant_name", IS_UNMANAGED),
        )
    )


def estimate_merchant_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct merchant counts from stored sketches: by month and region, by month, by region and overall."""
    measures = aliased_columns(
        transaction_rows="coalesce(sum(transaction_rows), 0)",
        managed_merchants="hll_sketch_estimate(hll_union_agg(managed_sketch, true))",
        unmanaged_merchants="hll_sketch_estimate(hll_union_agg(unmanaged_sketch, true))",
    )
    month, region = _SKETCH_KEYS
    detail = sketches.groupingSets(
        [[month, region], [month], [region]], month, region
    ).agg(
        *measures,
        *aliased_columns(
            level="array('month_region', 'month', 'region')[int(grouping_id())]"
        ),
    )
    overall = sketches.agg(*measures, *aliased_columns(level="'all'"))
    return union_all([detail, overall]).selectExpr("level", "* EXCEPT (level)")


def spend_quantiles(enriched: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 transaction spend per category and status, with a rank error of about 1/``accuracy``.

    Each quantile is an observed value. Integral amounts use an integer KLL sketch, so large values lose no precision.
    """
    probabilities = "array(0.5D, 0.9D, 0.99D)"
    quantiles_expr = f"percentile_approx(spend, {probabilities}, {accuracy})"
    if isinstance(enriched.schema["spend"].dataType, IntegralType):
        quantiles_expr = f"kll_sketch_get_quantile_bigint(kll_sketch_agg_bigint(spend, {3 * accuracy}), {probabilities})"
    return (
        enriched.filter("spend IS NOT NULL")
        .groupBy("merchant_category", "ownership_status")
        .agg(*aliased_columns(transaction_rows="count(*)", at=quantiles_expr))
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS spend_p50",
            "at[1] AS spend_p90",
            "at[2] AS spend_p99",
        )
    )


def frequent_unmanaged_domains(
    enriched: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find domains with at least ``min_share`` of unmanaged transactions, using a frequent-items sketch.

    The count error is under a quarter of the threshold, so all qualifying domains appear and none below half of it do.
    """
    max_items_tracked = int(12 / min_share)
    top_k = int(2 / min_share)
    return (
        enriched.filter(f"{IS_UNMANAGED} AND merchant_domain != ''")
        .selectExpr(
            "merchant_domain", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_accumulate(merchant_domain, {max_items_tracked})",
                rows="count(*)",
            )
        )
        # Group by a constant so that empty input yields no rows; a global aggregate would yield an empty sketch.
        .groupBy(*aliased_columns(everything="true"))
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
                total_rows="sum(rows)",
            )
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .filter(f"count >= {0.75 * min_share}D * total_rows")
        .toDF("merchant_domain", "estimated_rows", "total_rows")
    )
