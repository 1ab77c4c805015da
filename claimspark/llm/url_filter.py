"""Point-in-time URL filtering: classify crawl captures against the blocklists and allowlists in effect at fetch time.

Each list is a changelog of timestamped entries: ``list_name``, ``pattern``, ``action`` (block, allow or remove),
``listed_at`` and optionally ``expires_at``. The pattern ``example.com`` matches that host and its subdomains, and
``example.com/shop`` restricts the match to that path and its subpaths. Matching ignores scheme, user, port, query,
fragment, host case and percent-encoding in the path.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    isnull,
    last,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    try_url_decode,
    unix_micros,
    when,
)

from claimspark.llm.columns import pack_columns
from claimspark.operators.joins import lookup_join
from claimspark.operators.ordering import BLOCK, RangeBlocks, with_previous_row
from claimspark.sources.workspace import snapshot_with_metrics, snapshot

# In ascending order of precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")

_RULE_KEY = ["list_name", "pattern"]
_HOST_AND_PATH_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"


def _parse_url(url_column: str) -> list[Column]:
    """Parse a URL into host ``labels`` and path ``segments``. An IP address is a single label."""
    host = btrim(
        lower(regexp_extract(url_column, _HOST_AND_PATH_PATTERN, 1)), lit("*.")
    )
    path = rtrim(regexp_extract(url_column, _HOST_AND_PATH_PATTERN, 2))
    labels = when(host.rlike(r"^[0-9.]+$|^\["), array(host)).otherwise(
        split(host, r"\.")
    )
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return [
        array_remove(labels, "").alias("labels"),
        array_remove(split(decoded, "/"), "").alias("segments"),
    ]


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the validity interval of each block or allow entry.

    An entry is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is the earlier of its expiry
    and the next entry for the same list and pattern, or null if there is neither. Entries without a host, a timestamp
    or a known action are ignored, duplicates count once, and a null list name is treated as an empty string.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    parsed = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        *_parse_url("pattern"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower("action")).alias("precedence"),
        expiry.cast("timestamp").alias("expiry"),
    ).filter("size(labels) > 0 AND valid_from IS NOT NULL AND precedence > 0")
    changes = snapshot(
        parsed.groupBy(
            "list_name",
            _build_pattern(col("labels"), col("segments")).alias("pattern"),
            "valid_from",
        ).agg(
            F.max(
                struct("precedence", isnull("expiry").alias("lasting"), "expiry")
            ).alias("entry")
        )
    )
    with_next_change = with_previous_row(
        changes, _RULE_KEY, [-unix_micros("valid_from")], ["valid_from"]
    )
    return with_next_change.select(
        *_RULE_KEY,
        element_at(lit(list(ACTIONS)), col("entry.precedence").cast("int")).alias(
            "action"
        ),
        "valid_from",
        least("previous.valid_from", "entry.expiry").alias("valid_to"),
    ).filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")


def _explode_candidate_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each fetch into one row per pattern that could match it, up to the maximum listed host and path depth."""
    parsed = fetches.select("url", "at", *_parse_url("url")).filter("size(labels) > 0")
    host_depth = explode(sequence(lit(1), least(size("labels"), lit(max_labels))))
    path_depth = explode(sequence(lit(0), least(size("segments"), lit(max_segments))))
    exploded = parsed.withColumn("host_depth", host_depth).withColumn(
        "path_depth", path_depth
    )
    pattern = _build_pattern(
        F.slice("labels", -col("host_depth"), "host_depth"),
        F.slice("segments", 1, "path_depth"),
    )
    return exploded.select(
        "url", "at", "host_depth", "path_depth", pattern.alias("pattern")
    )


def _as_of_join(rule_matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each rule match to that rule's latest ``interval`` starting at or before the fetch time.

    Both sides are unioned and ordered by time, so a match never joins to more than one interval. To limit skew, a hot
    rule's timeline is split into range blocks, each seeded with the last interval from the preceding blocks.
    """
    interval_starts = intervals.select(
        *_RULE_KEY,
        unix_micros("valid_from").alias("at"),
        struct("valid_from", "valid_to", "action").alias("interval"),
    )
    timeline = snapshot(
        rule_matches.unionByName(interval_starts, allowMissingColumns=True)
    )
    tiebreaker = when(isnull("url"), -1).otherwise(F.abs(F.hash("url").cast("long")))
    blocks = RangeBlocks.fit(timeline, F.hash(*_RULE_KEY), col("at"), tiebreaker)
    prior_blocks_window = (
        Window.partitionBy(*_RULE_KEY)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_intervals = (
        blocks.assign(timeline.filter(F.hash(*_RULE_KEY).isin(blocks.cuts[0].tolist())))
        .groupBy(*_RULE_KEY, BLOCK)
        .agg(F.max("interval").alias("latest"))
        .select(
            *_RULE_KEY,
            BLOCK,
            F.max("latest").over(prior_blocks_window).alias("interval"),
        )
    )
    forward_fill_window = (
        Window.partitionBy(*_RULE_KEY, BLOCK)
        .orderBy("at", tiebreaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = blocks.assign(timeline).unionByName(
        seed_intervals, allowMissingColumns=True
    )
    return merged.withColumn(
        "interval", last("interval", ignorenulls=True).over(forward_fill_window)
    ).filter("url IS NOT NULL")


def _resolve_verdicts(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the ``verdict`` of the most specific active entry for each distinct ``url`` and ``at`` that has one."""
    intervals, max_depths = snapshot_with_metrics(
        intervals,
        labels=F.max(size(split(substring_index("pattern", "/", 1), r"\."))),
        segments=F.max(size(split("pattern", "/")) - 1),
    )
    candidates = _explode_candidate_patterns(
        fetches.dropna().distinct(),
        max_depths["labels"] or 1,
        max_depths["segments"] or 0,
    )
    rule_matches = lookup_join(
        candidates, intervals.select(_RULE_KEY).distinct(), ["pattern"]
    )
    joined = _as_of_join(rule_matches, intervals).select("*", "interval.*")
    active_matches = joined.filter(
        "valid_from IS NOT NULL AND (valid_to IS NULL OR at < unix_micros(valid_to))"
    )
    verdict = struct(
        "host_depth",
        "path_depth",
        (col("action") == "block").alias("blocked"),
        *VERDICT_COLUMNS[1:],
    )
    return active_matches.groupBy("url", "at").agg(F.max(verdict).alias("verdict"))


def _with_verdict(
    captures: DataFrame, entries: DataFrame, packed_row: Column
) -> DataFrame:
    fetches = captures.select(
        packed_row, "url", unix_micros(col("fetched_at").cast("timestamp")).alias("at")
    )
    verdicts = _resolve_verdicts(fetches.drop("row"), build_validity_intervals(entries))
    classified = lookup_join(fetches, verdicts, ["url", "at"], "left")
    return classified.withColumn("blocked", coalesce("verdict.blocked", lit(False)))


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` (the verdict and its matching entry) based on each row's ``url`` and ``fetched_at``.

    Among the entries active at fetch time, the longest host takes precedence, then the longest path, then block over
    allow. A capture with no matching entry, host or timestamp is not blocked and has null entry columns. Every input
    row is returned exactly once, including duplicates, and an empty list blocks nothing. Other columns pass through
    unless their name conflicts with an output column.
    """
    classified = _with_verdict(
        captures, entries, pack_columns(captures, VERDICT_COLUMNS)
    )
    return classified.select(
        "row.*", "blocked", *(f"verdict.{name}" for name in VERDICT_COLUMNS[1:])
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that ``classify_captures`` does not mark as blocked, with their columns unchanged."""
    return (
        _with_verdict(captures, entries, pack_columns(captures))
        .filter("NOT blocked")
        .select("row.*")
    )
