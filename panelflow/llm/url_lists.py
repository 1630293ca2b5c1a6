"""Point-in-time filtering of crawl captures against the URL blocklists and allowlists valid at fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.urls import url_host, url_path
from panelflow.operators.joins import allow_skew_join
from panelflow.session import materialize

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
PERIOD_DAYS = 30
VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")

_ENTRY_KEY = ("list_name", "pattern")
_MAX_TIMESTAMP_MICROS = 2**63 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``(list_name, pattern, action, valid_from, valid_to)`` intervals from timestamped list entries.

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``listed_at`` and optionally ``expires_at``.
    A pattern is a domain with an optional path prefix. An entry is valid from ``listed_at`` (inclusive)
    until it expires or is superseded by the next entry for the same list and pattern (exclusive);
    ``valid_to`` is null if neither happens. Entries without a host, a timestamp or one of the
    ``ACTIONS`` are ignored, and repeated entries are deduplicated.
    """
    return _convert_bounds_to_timestamps(_build_validity_intervals(entries)).select(
        *_ENTRY_KEY, "action", "valid_from", "valid_to"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` to each capture: a blocked flag and the entry that blocked or allowed it.

    An entry matches if it was valid at ``fetched_at``, its domain is the host of ``url`` or a parent
    domain, and its path segments are a prefix of the URL's. Precedence is longest domain, longest path,
    allow over block, then greatest list name. Captures without a timestamp match only open-ended
    entries, and captures without a URL are never blocked. Existing verdict columns are overwritten.

    The as-of join is an equi-join on pattern and period. Each capture joins only to intervals in its own
    period, regardless of the length of a pattern's history, and hot hosts are spread across periods.
    """
    intervals = materialize(_build_validity_intervals(entries))
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()
    fetched_micros = F.coalesce(
        _to_unix_micros("fetched_at"), F.lit(_MAX_TIMESTAMP_MICROS - 1)
    )
    # Truncate URLs to the maximum entry depth, since deeper components cannot affect the result.
    url_parts = _split_url(F.col("url"), max_labels or 1, max_segments or 0)
    join_key = F.struct(
        url_parts.alias("address"), fetched_micros.alias("moment")
    ).alias("capture")
    keyed = captures.drop(*VERDICT_COLUMNS).select(join_key, F.struct("*").alias("own"))

    probes = (
        keyed.select("capture")
        .distinct()
        .select(
            "capture",
            _time_bucket(F.col("capture.moment")).alias("period"),
            F.explode(_candidate_patterns(F.col("capture.address"))).alias("pattern"),
        )
    )
    probes = materialize(
        probes.join(intervals.select("pattern"), "pattern", "left_semi")
    )
    matches = probes.join(
        allow_skew_join(_explode_by_period(intervals, probes)), ["pattern", "period"]
    ).filter(
        F.col("capture.moment").between(F.col("valid_from"), F.col("valid_to") - 1)
    )
    is_allowed = (F.col("action") == "allow").alias("allows")
    precedence = F.struct("labels", "segments", is_allowed, *VERDICT_COLUMNS[1:])
    verdicts = (
        matches.groupBy("capture")
        .agg(F.max(precedence).alias("entry"))
        .select("capture", "entry.*")
    )
    with_verdicts = keyed.join(
        allow_skew_join(_convert_bounds_to_timestamps(verdicts)), "capture", "left"
    )
    return with_verdicts.select(
        "own.*",
        F.col("allows").eqNullSafe(False).alias("blocked"),
        *VERDICT_COLUMNS[1:],
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures that ``flag_blocked_captures`` marks as blocked, preserving the input columns."""
    wrapped = captures.select("url", "fetched_at", F.struct("*").alias("original"))
    return (
        flag_blocked_captures(wrapped, entries)
        .filter(~F.col("blocked"))
        .select("original.*")
    )


def _to_unix_micros(column_name: str) -> Column:
    return F.unix_micros(F.col(column_name).cast("timestamp"))


def _time_bucket(unix_micros: Column) -> Column:
    return F.floor(unix_micros / (PERIOD_DAYS * 86_400_000_000))


def _convert_bounds_to_timestamps(intervals: DataFrame) -> DataFrame:
    valid_to = F.timestamp_micros(
        F.nullif(F.col("valid_to"), F.lit(_MAX_TIMESTAMP_MICROS))
    )
    return intervals.withColumns(
        {"valid_from": F.timestamp_micros("valid_from"), "valid_to": valid_to}
    )


def _split_url(
    url: Column, max_labels: int = 2**30, max_segments: int = 2**30
) -> Column:
    """Split a URL into host labels (TLD first) and path segments, truncated to the given depths."""
    host = F.split(url_host(url), r"\.")
    path = F.split(F.rtrim(url_path(url)), "/")
    return F.struct(
        F.slice(F.reverse(F.array_remove(host, "")), 1, max_labels).alias("labels"),
        F.slice(F.array_remove(path, ""), 1, max_segments).alias("segments"),
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(F.reverse(labels), "."), segments)


def _candidate_patterns(url_parts: Column) -> Column:
    """Return every combination of a URL's domain suffixes and path prefixes."""

    def build_prefixes(parts: Column) -> Column:
        return F.transform(parts, lambda _, position: F.slice(parts, 1, position + 1))

    paths = F.array_prepend(
        build_prefixes(url_parts["segments"]), F.array().cast("ARRAY<STRING>")
    )
    domains = build_prefixes(url_parts["labels"])
    return F.flatten(
        F.transform(
            domains,
            lambda domain: F.transform(
                paths, lambda path: _build_url_pattern(domain, path)
            ),
        )
    )


def _build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build intervals in microseconds. Successors are found per period, so no task holds a full history."""
    url_parts = _split_url(F.col("pattern"))
    expiry = (
        _to_unix_micros("expires_at")
        if "expires_at" in entries.columns
        else F.lit(None)
    )
    valid_entries = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _build_url_pattern(url_parts["labels"], url_parts["segments"]).alias("pattern"),
        F.size(url_parts["labels"]).alias("labels"),
        F.size(url_parts["segments"]).alias("segments"),
        _to_unix_micros("listed_at").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("rank"),
        F.coalesce(expiry, F.lit(_MAX_TIMESTAMP_MICROS)).alias("expiry"),
        "action",
    ).filter(
        (F.col("labels") > 0) & (F.col("rank") > 0) & F.col("valid_from").isNotNull()
    )
    top_ranked_entry = F.max(
        F.struct("rank", "expiry", "action", "labels", "segments")
    ).alias("entry")
    changes = (
        valid_entries.groupBy(*_ENTRY_KEY, "valid_from")
        .agg(top_ranked_entry)
        .withColumn("period", _time_bucket(F.col("valid_from")))
    )

    first_changes = changes.groupBy(*_ENTRY_KEY, "period").agg(
        F.min("valid_from").alias("first")
    )
    next_period = F.lead("first").over(
        Window.partitionBy(*_ENTRY_KEY).orderBy("period")
    )
    next_change = F.lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEY, "period").orderBy("valid_from")
    )
    with_next_period = changes.join(
        first_changes.withColumn("next_period", next_period), [*_ENTRY_KEY, "period"]
    )
    intervals = with_next_period.withColumn(
        "valid_to", F.least("entry.expiry", next_change, "next_period")
    )
    return intervals.select(
        *_ENTRY_KEY,
        "entry.action",
        "entry.labels",
        "entry.segments",
        "valid_from",
        "valid_to",
    ).filter((F.col("action") != "remove") & (F.col("valid_from") < F.col("valid_to")))


def _explode_by_period(intervals: DataFrame, probes: DataFrame) -> DataFrame:
    """Explode each interval into one row per overlapping period in which its pattern was captured."""
    capture_periods = allow_skew_join(
        probes.groupBy("pattern").agg(F.collect_set("period").alias("periods"))
    )
    first_period = _time_bucket(F.col("valid_from"))
    last_period = _time_bucket(F.col("valid_to") - 1)
    periods = F.filter(
        "periods", lambda period: period.between(first_period, last_period)
    )
    return (
        intervals.join(capture_periods, "pattern")
        .withColumn("period", F.explode(periods))
        .drop("periods")
    )
