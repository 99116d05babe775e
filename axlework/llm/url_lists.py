"""Point-in-time filtering of web captures against URL block lists and allow lists.

A list's timestamped additions and removals are converted to validity intervals. An as-of join then matches each
capture to the latest interval of a list entry that started at or before the fetch. The combined timeline is
range-partitioned, so neither a hot host nor an entry with a long history skews a single task, and each capture is
compared with at most one interval per entry.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.execution import collect_aggregates, materialize, get_shuffle_partitions
from axlework.functions.text import lower, strip
from axlework.llm.skew import salted_join
from axlework.operators.ordering import OrderedRows

# An optional scheme and user, the host, an optional port, and the path up to the query or fragment.
_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::[^/?#]*)?([^?#]*)"

_ENTRY_KEYS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``valid_from`` and ``valid_to`` (exclusive; null if open) per interval.

    ``entries`` has ``list_name``, ``pattern``, ``action`` ("add" or "remove") and ``effective_at``. A pattern is
    a host, which also matches its subdomains, optionally followed by whole path segments. Adding a listed pattern
    or removing an unlisted one is a no-op; on equal timestamps the removal takes precedence. Entries with a null,
    an unknown action or no host are ignored.
    """
    labels, segments = _split_url("pattern")
    changes = (
        entries.where(F.col("action").isin("add", "remove") & (F.size(labels) > 0))
        .select(
            "list_name",
            _build_url_pattern(labels, segments).alias("pattern"),
            "action",
            "effective_at",
        )
        .dropna()
        .distinct()
    )
    removed_at = F.when(F.col("action") == "remove", F.col("effective_at"))
    latest_first = [F.desc("effective_at"), F.desc("action")]
    return (
        OrderedRows.in_ranges(
            changes,
            _ENTRY_KEYS,
            latest_first,
            get_shuffle_partitions(entries.sparkSession),
        )
        .running(valid_to=(F.min, removed_at))
        .result()
        .where("action = 'add' and (valid_to is null or effective_at < valid_to)")
        .groupBy(*_ENTRY_KEYS, "valid_to")
        .agg(F.min("effective_at").alias("valid_from"))
        .select(*_ENTRY_KEYS, "valid_from", "valid_to")
    )


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    allow_lists: Collection[str] = (),
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Return ``page_id``, ``url``, ``fetched_at``, ``blocked``, ``active_entries`` and the deciding entry per capture.

    Every list in ``entries`` is a block list unless named in ``allow_lists``. Among the entries that match the URL
    and are valid at fetch time, precedence goes to the longest host, then the longest path, then allow lists, then
    the list name that sorts last. Host matching is case-insensitive; scheme, user, port, query and fragment are
    ignored. A capture with a null URL or timestamp, or with no host, matches nothing and is not blocked.
    Duplicate rows are preserved, and either table may be empty.
    """
    intervals = materialize(build_validity_intervals(entries))
    fetches = captures.select(id_column, url_column, time_column).toDF(
        "page_id", "url", "fetched_at"
    )
    fetches = materialize(fetches.withColumn("fetch", F.monotonically_increasing_id()))

    labels, segments = _split_url("pattern")
    is_allow_list = F.col("list_name").isin(*allow_lists).alias("allows")
    precedence = F.struct(
        F.size(labels),
        F.size(segments),
        is_allow_list,
        *_ENTRY_KEYS,
        "valid_from",
        "valid_to",
    )
    decisions = (
        _join_as_of_fetch(_join_matching_entries(fetches, intervals), intervals)
        .groupBy("fetch")
        .agg(F.count("*").alias("active_entries"), F.max(precedence).alias("deciding"))
    )
    return fetches.join(decisions, "fetch", "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.coalesce(~F.col("deciding.allows"), F.lit(False)).alias("blocked"),
        F.zeroifnull("active_entries").alias("active_entries"),
        *(f"deciding.{name}" for name in intervals.columns),
    )


def _join_matching_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to every entry that matches its URL, regardless of when the entry was valid.

    The join keys are the URL's host suffixes combined with its path prefixes, up to the maximum depth of any entry.
    """
    labels, segments = _split_url("pattern")
    max_depths = collect_aggregates(
        intervals, labels=F.max(F.size(labels)), segments=F.max(F.size(segments))
    )

    def explode_depths(column: str, min_depth: int) -> Column:
        return F.explode(
            F.sequence(
                F.lit(min_depth),
                F.least(F.size(column), F.lit(max_depths[column] or min_depth)),
            )
        )

    host_suffix = F.slice("labels", -F.col("host_depth"), F.col("host_depth"))
    patterns = (
        fetches.select("fetch", "fetched_at", *_split_url("url"))
        .where("fetched_at is not null and size(labels) > 0")
        .withColumn("host_depth", explode_depths("labels", 1))
        .withColumn("path_depth", explode_depths("segments", 0))
        .select(
            "fetch",
            "fetched_at",
            _build_url_pattern(
                host_suffix, F.slice("segments", 1, F.col("path_depth"))
            ).alias("pattern"),
        )
    )
    return salted_join(
        patterns,
        intervals.select(*_ENTRY_KEYS).distinct(),
        ["pattern"],
        "inner",
        "fetch",
    )


def _join_as_of_fetch(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join ``matches`` to ``intervals``, keeping the rows whose entry was valid at fetch time."""
    interval = F.struct("valid_from", "valid_to").alias("interval")
    interval_starts = intervals.select(
        *_ENTRY_KEYS, F.col("valid_from").alias("time"), interval
    )
    events = interval_starts.unionByName(
        matches.withColumnRenamed("fetched_at", "time"), allowMissingColumns=True
    )
    sort_order = [F.col("time"), F.asc_nulls_first("fetch")]
    return (
        OrderedRows.in_ranges(
            events,
            _ENTRY_KEYS,
            sort_order,
            get_shuffle_partitions(matches.sparkSession),
        )
        .running(latest=(F.max, F.col("interval")))
        .result()
        .select("fetch", "time", *_ENTRY_KEYS, "latest.*")
        .where(
            "fetch is not null and valid_from <= time and (valid_to is null or time < valid_to)"
        )
    )


def _split_url(url_column: str) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(strip(url_column), _URL_PATTERN, group) for group in (1, 2)
    )
    labels = F.array_remove(F.split(lower(host), r"\."), "")
    return labels.alias("labels"), F.array_remove(F.split(path, "/"), "").alias(
        "segments"
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
