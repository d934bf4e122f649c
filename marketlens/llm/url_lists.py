"""Point-in-time evaluation of crawl captures against URL blocklists and allowlists.

A list *entry* has a ``list_name``, a ``pattern``, an ``action``, an ``effective_at`` timestamp and
an optional ``expires_at``. A pattern is a host, which also matches its subdomains, with an optional
path, which also matches its subpaths. The action is ``block``, ``allow``, or ``remove`` to delete the
pattern from that list. Scheme, credentials, port, query, fragment and host case are ignored.
All time columns must have the same timestamp type. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    call_function,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    least,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from marketlens.functions.times import to_microseconds
from marketlens.operators.distribution import fit_range_bucketizer
from marketlens.operators.sequences import (
    with_window_columns,
    next_non_null,
    previous_non_null,
)
from marketlens.operators.skew import skew_join, broadcast_or_skew_join
from marketlens.sources.folders import checkpoint_df

# In ascending order of priority, for resolving conflicting entries.
_ACTIONS = ["remove", "allow", "block"]

# Group 1 captures the host and group 2 the path.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
)
_IP_ADDRESS_PATTERN = r"^(?:\[.*|[\d.]+)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the validity intervals of each block or allow ``action`` per ``list_name`` and ``pattern``.

    An entry is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive): the earlier of its
    expiry and the list's next entry for the pattern, or null if there is neither. Among simultaneous
    entries, block takes priority over allow and allow over remove, then the later expiry wins.
    Entries without a host, a timestamp or a known action are ignored.
    """
    null_timestamp = lit(None).cast(entries.schema["effective_at"].dataType)
    expiry = col("expires_at") if "expires_at" in entries.columns else null_timestamp
    priority = array_position(lit(_ACTIONS), lower("action")).cast("int")
    precedence = struct(
        priority.alias("strength"), expiry.isNull(), expiry.alias("expiry")
    )
    changes = (
        entries.select(
            "list_name",
            _normalize_url(col("pattern")).alias("pattern"),
            col("effective_at").alias("valid_from"),
            precedence.alias("entry"),
        )
        .dropna(subset=["pattern", "valid_from"])
        .where(col("entry.strength") > 0)
        .groupBy("list_name", "pattern", "valid_from")
        .agg(F.max("entry").alias("entry"))
    )
    rule_keys = ["list_name", "pattern"]
    bucketed = _add_time_buckets(changes, "valid_from")
    with_next = with_window_columns(
        bucketed, rule_keys, "valid_from", "period", next=next_non_null("valid_from")
    )
    intervals = with_next.select(
        *rule_keys,
        element_at(lit(_ACTIONS), col("entry.strength")).alias("action"),
        "valid_from",
        least("next", "entry.expiry").alias("valid_to"),
    )
    return intervals.where(
        (col("action") != "remove") & _ends_after("valid_to", "valid_from")
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag to each capture, based on its ``url`` as of ``fetched_at``.

    The most specific active entry wins: longest host, then longest path, then block over allow,
    then the last list by name. Its ``list_name``, ``pattern``, ``action``, ``valid_from`` and
    ``valid_to`` are also added, overwriting existing columns of those names. They are null and the
    capture is not blocked if no entry applies, or if the capture has no host or no timestamp.
    All rows are returned, including duplicates, and either input may be empty.
    """
    rule_id = xxhash64("list_name", "pattern")
    intervals = checkpoint_df(
        build_validity_intervals(entries).withColumn("rule", rule_id)
    )
    key_cols = _normalize_url(col("url")).alias("address"), col("fetched_at").alias(
        "at"
    )
    capture_keys = captures.select(*key_cols).dropna().distinct()
    rules = intervals.select(md5("pattern").alias("digest"), "rule").distinct()
    candidates = capture_keys.select(
        "*", explode(_candidate_patterns(intervals)).alias("pattern")
    )
    candidates = candidates.select("address", "at", md5("pattern").alias("digest"))
    matches = checkpoint_df(
        broadcast_or_skew_join(candidates, rules, ["digest"], "inner").drop("digest")
    )

    active_entries = _as_of_join(matches.select("rule", "at").distinct(), intervals)
    host = F.substring_index("entry.pattern", "/", 1)
    precedence = struct(length(host), length("entry.pattern"), "entry.action", "entry")
    best_matches = (
        skew_join(matches, active_entries, ["rule", "at"], "inner")
        .groupBy("address", "at")
        .agg(F.max(precedence)["entry"].alias("entry"))
    )
    keyed_rows = captures.select(*key_cols, struct("*").alias("row"))
    result_row = col("row").withField(
        "blocked", col("entry.action").eqNullSafe("block")
    )
    for name in best_matches.schema["entry"].dataType.names:
        result_row = result_row.withField(name, col("entry")[name])
    return (
        skew_join(keyed_rows, best_matches, ["address", "at"])
        .select(result_row.alias("row"))
        .select("row.*")
    )


def _add_time_buckets(df: DataFrame, time_col: str) -> DataFrame:
    """Add a ``period`` column that splits ``time_col`` into quantile buckets of roughly equal size."""
    is_tz_aware = isinstance(df.schema[time_col].dataType, TimestampType)
    micros = (
        unix_micros(time_col)
        if is_tz_aware
        else to_microseconds(col(time_col).cast("timestamp_ntz"))
    )
    with_micros = checkpoint_df(df.withColumn("tick", micros))
    return (
        fit_range_bucketizer(with_micros, "tick")
        .setOutputCol("period")
        .transform(with_micros)
        .drop("tick")
    )


def _ends_after(end_col: str, time_col: str) -> Column:
    return col(end_col).isNull() | (col(end_col) > col(time_col))


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its host and path without empty labels or segments, or null if it has no host."""
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    segments = array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")
    return when(host != "", concat_ws("/", host, segments))


def _candidate_patterns(intervals: DataFrame) -> Column:
    """Generate all patterns that match ``address``, up to the maximum listed host and path depth."""

    def host_labels(url_col: str) -> Column:
        return split(F.substring_index(url_col, "/", 1), r"\.")

    depth_aggs = F.max(size(host_labels("pattern"))), F.max(size(split("pattern", "/")))
    max_labels, max_segments = (
        count or 1 for count in intervals.agg(*depth_aggs).first()
    )

    def substring_index(text: Column, delimiter: str, count: Column) -> Column:
        return call_function("substring_index", text, lit(delimiter), count)

    def capped_sequence(count: Column, max_count: int) -> Column:
        return sequence(lit(1), least(count, lit(max_count)))

    def expand_path_prefixes(domain: Column) -> Column:
        address = concat(domain, substr("address", length(host) + 1))
        segment_counts = capped_sequence(size(split("address", "/")), max_segments)
        return transform(
            segment_counts, lambda count: substring_index(address, "/", count)
        )

    host = F.substring_index("address", "/", 1)
    label_counts = capped_sequence(size(host_labels("address")), max_labels)
    domains = transform(label_counts, lambda count: substring_index(host, ".", -count))
    hosts = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(domains)
    return flatten(transform(hosts, expand_path_prefixes))


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each distinct (``rule``, ``at``) lookup to the ``entry`` active then, dropping unmatched rows.

    Lookups and interval starts are unioned into one timeline per rule and the entry is forward-filled.
    The cost is linear however often a rule changed, and skewed rules are split across time buckets.
    """
    entry = struct("list_name", "pattern", "action", "valid_from", "valid_to").alias(
        "entry"
    )
    starts = intervals.select("rule", col("valid_from").alias("at"), entry)
    timeline = _add_time_buckets(
        starts.unionByName(lookups, allowMissingColumns=True), "at"
    )
    is_lookup = col("entry").isNull()
    with_sort_key = timeline.withColumn(
        "turn", struct("at", is_lookup.alias("is_moment"))
    )
    filled = with_window_columns(
        with_sort_key, ["rule"], "turn", "period", last=previous_non_null("entry")
    )
    is_active = col("last").isNotNull() & _ends_after("last.valid_to", "at")
    matched = filled.where(is_lookup & is_active)
    return matched.select("rule", "at", col("last").alias("entry"))
