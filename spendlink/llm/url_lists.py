"""Evaluate each URL capture against the blocklists and allowlists in effect at its fetch time.

Each list is a changelog of timestamped entries with these columns:

* ``list_name``
* ``pattern``: a domain, which also matches its subdomains, and an optional path, which also matches its subpaths
* ``action``: ``block``, ``allow``, or ``remove`` to delete the pattern from the list
* ``effective_at``: when the entry takes effect; null if it has no start time
* ``expires_at``: when the entry expires unless superseded earlier; null if it never expires

Entries are converted to validity intervals and matched to captures with an as-of join, using only built-in functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spendlink.functions.expressions import aliased_columns
from spendlink.llm.documents import join_results, bind_variable
from spendlink.operators.joins import BucketJoinSide, bucket_join, lookup_join
from spendlink.operators.ordering import with_adjacent_value
from spendlink.sources.checkpoints import checkpoint, checkpoint_with_metrics

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
MATCHED_ENTRY_COLUMNS = ["list_name", "pattern", "action", "valid_from", "valid_to"]

# Optional scheme and user, the host, an optional port, and the path.
_URL_REGEX = r"^\\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\\[[^\\]]*\\]|[^/?#:\\s]*)[^/?#]*([^?#\\s]*)"
_MIN_TIMESTAMP = "TIMESTAMP '0001-01-02'"
_TIME_BUCKET_SECONDS = 30 * 24 * 3600


def _host_labels(url: str) -> str:
    return f"filter(split(lower(regexp_extract({url}, '{_URL_REGEX}', 1)), '[.]'), label -> label NOT IN ('', '*'))"


def _path_segments(url: str) -> str:
    return f"array_remove(split(regexp_extract({url}, '{_URL_REGEX}', 2), '/'), '')"


def _build_pattern(labels: str, segments: str) -> str:
    return f"concat_ws('/', array_join({labels}, '.'), {segments})"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each block or allow entry with its validity interval ``[valid_from, valid_to)``. Null means unbounded.

    An entry is valid until it expires or is superseded by a newer entry for the same list and pattern. For entries
    with the same effective time, precedence is block, then allow, then remove, with ties broken by latest expiry.
    Entries with no domain or an unknown action are ignored.
    """
    pattern = _build_pattern(_host_labels("pattern"), _path_segments("pattern"))
    valid_entries = entries.selectExpr(
        f"named_struct('list_name', list_name, 'pattern', {pattern}) AS slot",
        f"coalesce(timestamp(effective_at), {_MIN_TIMESTAMP}) AS valid_from",
        "array_position(array('remove', 'allow', 'block'), lower(action)) AS priority",
        "lower(action) AS action",
        "timestamp(expires_at) AS expires_at",
    ).filter("priority > 0 AND slot.pattern RLIKE '^[^/]'")
    changes = valid_entries.groupBy("slot", "valid_from").agg(
        *aliased_columns(
            entry="max(struct(priority, expires_at IS NULL, expires_at, action))"
        )
    )
    return (
        with_adjacent_value(
            changes, "slot", "valid_from", "valid_from", "replaced_at", later=True
        )
        .selectExpr(
            "slot.*",
            "entry.action",
            "valid_from",
            "least(replaced_at, entry.expires_at) AS valid_to",
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")
        .withColumn("valid_from", expr(f"nullif(valid_from, {_MIN_TIMESTAMP})"))
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the ``MATCHED_ENTRY_COLUMNS`` to every row of ``captures`` (``url``, ``fetched_at``).

    Among matching entries active at fetch time, the longest domain takes precedence, then the longest path. Ties
    prefer block over allow, then the list name that sorts last. Hosts are case-insensitive and paths are
    case-sensitive; scheme, port, query and fragment are ignored. A capture with no fetch time only matches entries
    with no end time. A capture with no URL or no matching entry is not blocked and has null entry columns.
    """
    capture_key = (
        "named_struct('url', string(url), 'fetched_at', timestamp(fetched_at))"
    )
    matches = _join_active_entries(
        captures.selectExpr(f"{capture_key} AS capture"),
        build_validity_intervals(entries),
    )
    precedence = "struct(domain_depth, path_depth, action = 'block', list_name, pattern, action, valid_from, valid_to)"
    best_matches = (
        matches.groupBy("capture")
        .agg(*aliased_columns(best=f"max({precedence})"))
        .select("capture", "best.*")
    )
    joined, result_col = join_results(
        captures, capture_key, best_matches, MATCHED_ENTRY_COLUMNS
    )
    output_columns = {"blocked": expr(f"{result_col}.action <=> 'block'")} | {
        name: col(result_col)[name] for name in MATCHED_ENTRY_COLUMNS
    }
    return joined.withColumns(output_columns).drop(result_col)


def _join_active_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each capture to the intervals that match its URL and contain its fetch time.

    Both sides are bucketed by pattern and 30-day period to avoid joining a capture to a pattern's full history. No
    interval starts after a pattern's last dated entry, so all later times are clamped to one period, as are all times
    before its first.
    """
    depth_columns = aliased_columns(
        domain_depth=f"size({_host_labels('pattern')})",
        path_depth=f"size({_path_segments('pattern')})",
    )
    intervals, max_depths = checkpoint_with_metrics(
        intervals.select("*", *depth_columns),
        domain="coalesce(max(domain_depth), 1)",
        path="coalesce(max(path_depth), 0)",
    )
    start_period = _period("valid_from")
    period_bounds = checkpoint(
        intervals.groupBy("pattern").agg(
            *aliased_columns(
                earliest=f"nvl(min({start_period}) - 1, 0)",
                latest=f"nvl(max({start_period}), 0)",
            )
        )
    )
    candidates = captures.selectExpr(
        "capture",
        f"explode({_covering_patterns('capture.url', **max_depths)}) AS pattern",
    )
    captures_with_bounds, intervals_with_bounds = (
        checkpoint(lookup_join(side, period_bounds, ["pattern"], "inner", True))
        for side in (candidates, intervals)
    )

    def clamp_period(timestamp_expr: str) -> str:
        return f"greatest(least({_period(timestamp_expr)}, latest), earliest)"

    fetch_bucket = f"xxhash64(pattern, {clamp_period('capture.fetched_at')}) AS bucket"
    periods = f"sequence(nvl2(valid_from, {clamp_period('valid_from')}, earliest), {clamp_period('valid_to')})"
    interval_buckets = (
        f"explode(transform({periods}, period -> xxhash64(pattern, period))) AS bucket"
    )
    active_at_fetch = "(valid_from <= capture.fetched_at AND capture.fetched_at < valid_to) IS NOT FALSE"
    return bucket_join(
        BucketJoinSide(
            captures_with_bounds,
            lambda df: df.selectExpr("capture", "pattern AS sought", fetch_bucket),
        ),
        BucketJoinSide(
            intervals_with_bounds,
            lambda df: df.selectExpr(*intervals.columns, interval_buckets),
        ),
        expr(
            f"sought = pattern AND IF(capture.fetched_at IS NULL, valid_to IS NULL, {active_at_fetch})"
        ),
    )


def _period(timestamp_expr: str) -> str:
    return f"floor(unix_seconds({timestamp_expr}) / {_TIME_BUCKET_SECONDS})"


def _covering_patterns(url: str, domain: int, path: int) -> str:
    """Build SQL for all patterns that match a URL and have at most ``domain`` labels and ``path`` segments."""
    pattern = _build_pattern("slice(labels, -d, d)", "slice(segments, 1, p)")
    paths = f"transform(sequence(0, least(size(segments), {path})), p -> {pattern})"
    domains = (
        f"flatten(transform(sequence(1, least(size(labels), {domain})), d -> {paths}))"
    )
    return bind_variable(
        "labels",
        _host_labels(url),
        bind_variable(
            "segments", _path_segments(url), f"IF(size(labels) > 0, {domains}, NULL)"
        ),
    )
