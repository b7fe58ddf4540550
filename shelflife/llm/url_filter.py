"""Classify web captures against a URL blocklist and allowlist as of each page's fetch time.

The list is a log of timestamped entries, which are converted to validity intervals. For each pattern that matches a
capture's URL, an as-of join finds the interval active at fetch time. The join range-partitions and sorts captures and
intervals together, so neither a hot host nor a pattern with a long history causes join fan-out or partition skew.
Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.binding import bind_once, evaluate_once
from shelflife.llm.corpus import deduplicate_by_id, unused_column_name
from shelflife.scaling.joins import first_row_per_key, union_all
from shelflife.scaling.ordering import with_preceding_aggregates
from shelflife.sources.scratch import materialize, materialize_observing

# Strictest first. This order breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("block", "allow", "remove")

# Captures the host and path, skipping the optional scheme, user info and port.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#\\]*@)?(\[[^\]/]*\]|[^/?#:\\\s]*)(?::\d*)?([^?#\s]*)"

# Matches a percent sign unless it encodes an unreserved character: a letter, a digit or -._~ (RFC 3986, section 2.3).
_PRESERVED_ESCAPE_PATTERN = r"(?i)%(?!2[DE]|3\d|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    """Split the URL path into normalized segments, decoding unreserved characters and resolving `.` and `..`."""
    escaped = F.regexp_replace(
        F.regexp_replace(
            F.regexp_extract(url, _URL_PATTERN, 2), _PRESERVED_ESCAPE_PATTERN, "%25"
        ),
        r"\+",
        "%2B",
    )
    decoded_segments = F.array_remove(
        F.array_remove(F.split(F.url_decode(escaped), r"[/\\]"), ""), "."
    )

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    def resolve_dot_segments(segments: Column) -> Column:
        root = F.array().cast("array<string>")
        return F.when(
            F.array_contains(segments, ".."), F.aggregate(segments, root, apply_segment)
        ).otherwise(segments)

    return bind_once(decoded_segments, resolve_dot_segments)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build each entry's validity interval, from `listed_at` until its expiry or the next entry for the same pattern.

    A pattern is a domain with an optional path, and also matches subdomains and subpaths. A `remove` entry only
    closes the previous interval. Ties on pattern and timestamp are broken by the strictest action, then the latest
    expiry. Entries with no host, no timestamp or an action outside `ACTIONS` are ignored.

    Args:
        entries: `pattern`, `action`, `category`, `listed_at`, and `expires_at`, which is null for no expiry.

    Returns:
        The normalized `pattern`, `action`, `category`, `valid_from`, and `valid_to` (exclusive; null if open-ended).
    """
    labels = _host_labels(F.col("pattern"))
    valid_entries = entries.filter(
        (F.size(labels) > 0) & F.col("action").isin(*ACTIONS) & F.isnotnull("listed_at")
    ).select(
        _build_pattern(labels, _path_segments(F.col("pattern"))).alias("pattern"),
        "action",
        "category",
        "listed_at",
        "expires_at",
    )
    action_rank = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    deduplicated = first_row_per_key(
        valid_entries,
        ["pattern", "listed_at"],
        [action_rank, F.desc_nulls_first("expires_at"), F.asc_nulls_last("category")],
    )
    intervals = with_preceding_aggregates(
        deduplicated,
        ["pattern"],
        [F.desc("listed_at")],
        replaced_at=(F.min, F.col("listed_at")),
    )
    is_empty_interval = F.coalesce(
        F.col("expires_at") <= F.col("listed_at"), F.lit(False)
    )
    return intervals.filter((F.col("action") != "remove") & ~is_empty_interval).select(
        "pattern",
        "action",
        "category",
        F.col("listed_at").alias("valid_from"),
        F.least("replaced_at", "expires_at").alias("valid_to"),
    )


def _expand_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each timestamped capture into all patterns that would match it, up to the given host and path depths."""
    url = F.col("url")
    parts = evaluate_once(
        F.struct(
            _host_labels(url).alias("labels"), _path_segments(url).alias("segments")
        )
    ).alias("parts")
    labels = F.col("parts.labels")
    segments = F.col("parts.segments")
    n_labels = F.col("n_labels")
    n_segments = F.col("n_segments")
    return (
        captures.select("page_id", F.col("fetched_at").alias("at"), parts)
        .filter(F.isnotnull("at") & (F.size(labels) > 0))
        .withColumn(
            "n_labels",
            F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))),
        )
        .withColumn(
            "n_segments",
            F.explode(
                F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))
            ),
        )
        .withColumn(
            "pattern",
            _build_pattern(
                F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n_segments)
            ),
        )
        .drop("parts")
    )


def _match_most_specific_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific `entry` active at fetch time for each `page_id` that has a match."""
    intervals, max_depths = materialize_observing(
        build_validity_intervals(entries),
        labels=F.max(F.size(_host_labels(F.col("pattern")))),
        segments=F.max(F.regexp_count("pattern", F.lit("/"))),
    )
    candidates = _expand_candidate_patterns(
        captures, max_depths["labels"] or 1, max_depths["segments"] or 0
    )
    listed_patterns = materialize(intervals.select("pattern").distinct())
    matched_candidates = materialize(
        candidates.join(listed_patterns, "pattern", "left_semi")
    )
    interval = F.struct(
        "valid_from", "valid_to", "pattern", "action", "category"
    ).alias("interval")
    timeline = union_all(
        intervals.select("pattern", F.col("valid_from").alias("at"), interval),
        matched_candidates,
    )

    # Interval rows have a null `page_id`, so they sort before captures fetched exactly at `valid_from`.
    latest = with_preceding_aggregates(
        timeline, ["pattern"], ["at", "page_id"], entry=(F.max, F.col("interval"))
    )
    has_ended = F.coalesce(F.col("entry.valid_to") <= F.col("at"), F.lit(False))
    active = latest.filter(F.isnotnull("page_id") & F.isnotnull("entry") & ~has_ended)
    return active.groupBy("page_id").agg(
        F.max_by("entry", F.struct("n_labels", "n_segments")).alias("entry")
    )


def with_url_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture using the entries active at its fetch time (see `build_validity_intervals`).

    The longest domain match takes precedence, then the longest path. Host matching ignores case, port and trailing
    dot. Path matching is case-sensitive and compares whole normalized segments, so `/x/../%61` equals `/a`. Rows with
    a null `page_id` are dropped and the rest are deduplicated by `page_id`. Added columns overwrite input columns
    with the same name.

    Args:
        captures: `page_id`, `url`, `fetched_at` and any other columns.

    Returns:
        The captures with `verdict`, one of `malformed` (null URL or no host), `undated` (no fetch time), `blocked`,
        `allowed` or `unlisted`; `kept`, true for `allowed` and `unlisted`; and the matched entry's `pattern`,
        `category`, `valid_from` and `valid_to`.
    """
    captures = deduplicate_by_id(captures, "page_id", content="url")
    entry_col_name = unused_column_name(captures, "entry")
    entry = F.col(entry_col_name)
    verdict = (
        F.when(F.size(_host_labels(F.coalesce("url", F.lit("")))) == 0, "malformed")
        .when(F.isnull("fetched_at"), "undated")
        .when(entry["action"] == "block", "blocked")
        .when(entry["action"] == "allow", "allowed")
        .otherwise("unlisted")
    )
    new_columns = {"verdict": verdict, "kept": verdict.isin("allowed", "unlisted")}
    new_columns |= {
        field: entry[field]
        for field in ("pattern", "category", "valid_from", "valid_to")
    }
    matches = _match_most_specific_entries(captures, entries).withColumnRenamed(
        "entry", entry_col_name
    )
    return (
        captures.join(matches, "page_id", "left")
        .withColumns(new_columns)
        .drop(entry_col_name)
    )
