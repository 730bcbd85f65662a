"""Document quality rules that take each host's failure rate into account.

Rule failures are counted per host. A beta prior is fitted to the rates of all hosts, and each host's rate is shrunk
toward it, so that a host with three documents is not rejected for two failures. The shrunk rate determines the verdict:

* ``rejected``: all of the host's documents are dropped.
* ``screened``: a document is kept only if it passes every rule.
* ``trusted``: a document needs to pass only the base rules, which preserves tables and source code from good sites.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.expressions import aliased_columns, quoted
from spendlink.llm.documents import exclude_by_key
from spendlink.llm.text_statistics import with_text_statistics
from spendlink.operators.joins import lookup_join
from spendlink.sources.checkpoints import checkpoint, checkpoint_with_metrics

# The failure condition for each rule. A document that fails a base rule is rejected regardless of its host.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
STYLE_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
REPORTED_COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class HostPolicy:
    """Verdict thresholds on the shrunk failure rate, and bounds on the prior strength as a document pseudo-count."""

    trusted_up_to: float = 0.05
    rejected_above: float = 0.5
    weakest_prior: float = 2.0
    strongest_prior: float = 1_000.0


def apply_host_rules(
    docs: DataFrame, host: str = "source", policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Return the text statistics, failed rules, host verdict and ``kept`` flag for each row of ``docs``.

    ``host`` is the name of the domain column. A null or blank text fails ``too_short``. Documents with a null host are
    unrelated, so they are screened and excluded from all rates. Duplicate rows each count toward their host's rate.
    """
    return _evaluate_documents(docs, host, policy).select(
        "document.doc_id",
        *REPORTED_COUNTS,
        "base_failed",
        "kept",
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_verdict",
    )


def filter_by_host_rules(
    docs: DataFrame, host: str = "source", policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that ``apply_host_rules`` marks as ``kept``, preserving all columns."""
    return exclude_by_key(
        docs,
        _evaluate_documents(docs, host, policy).filter("NOT kept").select("document"),
        _document_host_key(host),
    )


def classify_hosts(outcomes: DataFrame, policy: HostPolicy = HostPolicy()) -> DataFrame:
    """Compute each host's shrunk failure rate and verdict from per-document ``host`` and ``failed`` columns."""
    host_counts, totals = checkpoint_with_metrics(
        outcomes.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(*aliased_columns(n="count(*)", failures="count_if(failed)")),
        hosts="count(*)",
        documents="coalesce(sum(n), 0)",
        failures="coalesce(sum(failures), 0)",
        squared_sizes="coalesce(sum(double(n) * n), 0)",
        weighted_squared_rates="coalesce(sum(double(failures) * failures / n), 0)",
    )
    mean, strength = estimate_beta_prior(policy, **totals)
    return host_counts.selectExpr(
        "host", f"(failures + {mean * strength}D) / (n + {strength}D) AS rate"
    ).selectExpr(
        "host",
        "rate AS host_failure_rate",
        f"""CASE WHEN rate > {policy.rejected_above}D THEN 'rejected'
                 WHEN rate > {policy.trusted_up_to}D THEN 'screened'
                 ELSE 'trusted' END AS host_verdict""",
    )


def estimate_beta_prior(
    policy: HostPolicy,
    hosts: int,
    documents: int,
    failures: int,
    squared_sizes: float,
    weighted_squared_rates: float,
) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the beta-binomial method of moments (Kleinman, 1973).

    The more overdispersed the host failure rates are, the weaker the prior.
    """
    mean = failures / max(documents, 1)
    if hosts < 2 or documents == hosts or mean in (0, 1):
        return mean, policy.strongest_prior
    chi_squared = (weighted_squared_rates - documents * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (hosts - 1)) / (
        documents - squared_sizes / documents - (hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else policy.strongest_prior
    return mean, min(max(strength, policy.weakest_prior), policy.strongest_prior)


def _document_host_key(host: str) -> str:
    return f"named_struct('doc_id', doc_id, 'text_hash', xxhash64(text), 'host', {quoted(host)})"


def _evaluate_documents(docs: DataFrame, host: str, policy: HostPolicy) -> DataFrame:
    failures_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in (BASE_RULES | STYLE_RULES).items()
    )
    text_stats = with_text_statistics(
        docs.selectExpr(f"{_document_host_key(host)} AS document", "text")
    )
    rule_results = checkpoint(
        text_stats.select("document", "document.host", *REPORTED_COUNTS, "n_lines")
    ).select(
        "*",
        *aliased_columns(
            base_failed=" OR ".join(BASE_RULES.values()),
            failed_rules=f"concat_ws(',', {failures_sql})",
        ),
    )
    verdicts = classify_hosts(
        rule_results.selectExpr("host", "failed_rules != '' AS failed"), policy
    )
    keep_condition = "host_verdict = 'trusted' AND NOT base_failed OR host_verdict = 'screened' AND failed_rules = ''"
    with_verdicts = lookup_join(rule_results, verdicts, ["host"], rescan=True).fillna(
        {"host_verdict": "screened"}
    )
    return with_verdicts.withColumn("kept", expr(keep_condition))
