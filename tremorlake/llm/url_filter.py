"""Filtering captures by the URL lists as they stood when each was fetched. Built-in functions only.

A list is a log of dated entries (pattern, action, category, listed_at, expires_at). A pattern is a host, which
covers its subdomains, optionally followed by a path, which covers all below it. The action is "block", "allow"
or "remove". Each entry holds until the next one for its pattern, or until it expires.

The as-of join sorts a pattern's intervals and lookups together by time, so its cost is their sum rather than
their product. A pattern with very many of either is cut into ranges of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.joins import lookup_join, union_all
from tremorlake.operators.ordered import previous_non_null, lead, ordered_groups
from tremorlake.scratch import materialize, materialize_counted, materialize_observed

# Of entries for one pattern and instant, the last in this order holds.
ACTIONS = ("remove", "allow", "block")

# Scheme, user, then the host (group 1), port, and the path (group 2) up to a query or fragment.
_URL_PATTERN = r"(?s)^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#\\]*@)?(\[[^\]/]*\]|[^/?#\\:\s]*)(?::\d*)?([^?#\s]*)"


def _split_non_empty(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(text, separator), "")


def host_labels(url: Column | str) -> Column:
    """The lower-case parts of a URL's host. The scheme may be missing."""
    return _split_non_empty(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.")


def path_segments(url: Column | str) -> Column:
    return _split_non_empty(F.regexp_extract(url, _URL_PATTERN, 2), r"[/\\]")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, action, category, valid_from, valid_to) of the entries that block or allow.

    An interval includes its start but not its end, which is null while the entry stands. Entries without a
    host, a date or a known action are ignored, and repeated ones count once.
    """
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    dated = (
        entries.select(
            _build_pattern(host_labels("pattern"), path_segments("pattern")).alias(
                "pattern"
            ),
            F.lower(F.trim("action")).alias("action"),
            "category",
            F.col("listed_at").alias("valid_from"),
            "expires_at",
        )
        .where(
            (F.size(host_labels("pattern")) > 0)
            & F.col("valid_from").isNotNull()
            & (precedence > 0)
        )
        .groupBy("pattern", "valid_from")
        .agg(
            F.max(
                F.struct(
                    precedence,
                    F.isnull("expires_at"),
                    "expires_at",
                    "category",
                    "action",
                )
            ).alias("entry")
        )
    )
    return (
        ordered_groups(materialize(dated), ["pattern"], ["valid_from"])
        .scan(replaced_at=lead("valid_from"))
        .rows()
        .withColumn("valid_to", F.least("replaced_at", "entry.expires_at"))
        .where(
            "entry.action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
        )
        .select("pattern", "entry.action", "entry.category", "valid_from", "valid_to")
    )


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """(pattern, specificity) of each listable pattern that covers the columns `labels` and `segments`."""

    def lengths(parts: str, least: int, most: int) -> Column:
        return F.filter(
            F.lit(list(range(least, most + 1))), lambda length: length <= F.size(parts)
        )

    def pattern(labels: Column, segments: Column) -> Column:
        text = _build_pattern(
            F.slice("labels", -labels, labels), F.slice("segments", 1, segments)
        )
        return F.struct(
            text.alias("pattern"), F.array(labels, segments).alias("specificity")
        )

    def with_paths(labels: Column) -> Column:
        return F.transform(
            lengths("segments", 0, max_segments),
            lambda segments: pattern(labels, segments),
        )

    return F.flatten(F.transform(lengths("labels", 1, max_labels), with_paths))


def _match_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(url, fetched_at, ruling) for the distinct captures that an active entry covers."""
    intervals, depths = materialize_observed(
        validity_intervals(entries),
        F.max(F.size(host_labels("pattern"))),
        F.max(F.size(path_segments("pattern"))),
    )
    lookups = (
        captures.select("url", "fetched_at")
        .dropna()
        .distinct()
        .withColumns({"labels": host_labels("url"), "segments": path_segments("url")})
        .select(
            "url",
            F.col("fetched_at").alias("at"),
            F.inline(_candidate_patterns(depths[0] or 1, depths[1] or 0)),
        )
    )
    listed = lookup_join(
        lookups, intervals.select("pattern").distinct(), ["pattern"], "left_semi"
    )
    starts = intervals.select(
        "pattern", F.col("valid_from").alias("at"), F.struct("*").alias("interval")
    )
    both, count = materialize_counted(union_all([starts, listed]))
    in_time = ordered_groups(both, ["pattern"], ["at", F.asc_nulls_first("url")], count)
    return (
        in_time.scan(ruling=previous_non_null("interval"))
        .rows()
        .where(
            "url IS NOT NULL AND ruling IS NOT NULL AND (ruling.valid_to IS NULL OR at < ruling.valid_to)"
        )
        .groupBy("url", F.col("at").alias("fetched_at"))
        .agg(F.max_by("ruling", "specificity").alias("ruling"))
    )


def _with_matched_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    rows = captures.select("url", "fetched_at", F.struct("*").alias("row"))
    return lookup_join(rows, _match_rules(captures, entries), ["url", "fetched_at"])


def classify_captures(
    captures: DataFrame, entries: DataFrame, ruling: str = "ruling"
) -> DataFrame:
    """Add to each row of (url, fetched_at) the interval that decides it, or null if none covers it then.

    The pattern with the longest host decides, then that with the longest path; so "allow" makes exceptions.
    The host's case, scheme, user, port, query and fragment don't matter. No entry covers a null or malformed
    URL, or a null time. Repeated rows stay. All columns are kept, but for one that is named like `ruling`.
    An empty list covers nothing, no captures give no rows, and a URL may be of any length.
    """
    judged = _with_matched_rules(captures, entries)
    return judged.select(
        F.col("row").withField(f"`{ruling}`", F.col("ruling")).alias("row")
    ).select("row.*")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows, with all their columns, that were not blocked when they were fetched."""
    return (
        _with_matched_rules(captures, entries)
        .where("NOT ruling.action <=> 'block'")
        .select("row.*")
    )
