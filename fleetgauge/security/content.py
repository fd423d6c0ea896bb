"""Detect forbidden payload content, whether plain, percent-encoded or split across packets.

Payloads are scanned map-side. Only matches and short summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    bit_or,
    char_length,
    col,
    collect_list,
    concat_ws,
    contains,
    count,
    explode,
    getbit,
    left,
    lit,
    min_by,
    posexplode,
    position,
    right,
    shiftright,
    sort_array,
    struct,
    when,
)

from fleetgauge.functions.text import (
    decode_percent_escapes,
    fold_ascii,
    request_method,
    request_target,
)
from fleetgauge.security.rules import (
    CONTENT_RULES,
    SCOPE_COLUMNS,
    RuleTable,
    forbidden_sids,
    is_web,
)

_CONNECTION = ("src_ip", "src_port", "dst_ip")

# A match that spans a segment boundary has at most this many characters on either side.
_OVERLAP_CHARS = max(len(rule.text) for rule in CONTENT_RULES) - 1

# Number of tcp_seq bits merged per reassembly step, which bounds the segments per group.
_BITS_PER_STEP = 16


def rule_matches(packets: DataFrame, inspect_rules: DataFrame) -> DataFrame:
    """Return one row per content rule and in-scope packet whose payload contains the rule's text.

    first_position is a 1-based code point index. Rule text is matched literally, without wildcards.
    """
    ignore_case = col("ignore_case").eqNullSafe(True)
    match_text = col("match_text")
    payload = col("payload")
    rules = inspect_rules.filter(match_text != "").withColumn(
        "match_text", when(ignore_case, fold_ascii(match_text)).otherwise(match_text)
    )
    candidates = packets.filter(payload != "").select(
        "packet_id", "payload", fold_ascii(payload).alias("folded"), *SCOPE_COLUMNS
    )
    searchable_payload = when(ignore_case, col("folded")).otherwise(payload)
    first_position = position(match_text, searchable_payload).alias("first_position")
    return (
        RuleTable(rules)
        .join_applicable(candidates)
        .filter(contains(searchable_payload, match_text))
        .select("sid", "packet_id", first_position, "rule_action", "msg")
        .distinct()
    )


def rule_precision(
    packets: DataFrame, inspect_rules: DataFrame, packet_labels: DataFrame
) -> DataFrame:
    """Compute each content rule's match count and the hostile fraction of its labelled matches.

    A rule with no matches is unused; a low fraction means many false positives for analysts.
    """
    matches = rule_matches(packets, inspect_rules).join(
        packet_labels, "packet_id", "left"
    )
    match_stats = matches.groupBy("sid").agg(
        count("*").alias("match_count"),
        count("hostile").alias("labelled_count"),
        avg("hostile").alias("hostile_share"),
    )
    return (
        inspect_rules.filter(col("match_text") != "")
        .select("sid", "rule_action", "match_text")
        .join(match_stats, "sid", "left")
        .fillna(0, ["match_count", "labelled_count"])
    )


def forbidden_content(packets: DataFrame) -> DataFrame:
    """Return one row per web packet and matching built-in content rule, without the payload."""
    matched_sid = explode(forbidden_sids(col("payload")))
    return packets.filter(is_web()).withColumn("sid", matched_sid).drop("payload")


def encoded_requests(packets: DataFrame) -> DataFrame:
    """Find HTTP requests whose decoded target contains forbidden text.

    encoded_only flags matches that appear only after percent-decoding.
    """
    payload = col("payload")
    raw_target = col("raw_target")
    return (
        packets.filter(is_web())
        .withColumn("raw_target", request_target(payload))
        .withColumn("decoded_target", decode_percent_escapes(raw_target))
        .withColumn("sid", explode(forbidden_sids(col("decoded_target"))))
        .select(
            "packet_id",
            "sid",
            request_method(payload).alias("http_method"),
            "raw_target",
            "decoded_target",
            (~array_contains(forbidden_sids(raw_target), col("sid"))).alias(
                "encoded_only"
            ),
        )
        .distinct()
    )


def reassembled_matches(packets: DataFrame) -> DataFrame:
    """Find forbidden text per web connection, flagging matches found in no single segment.

    Segments are ordered and deduplicated by tcp_seq, keeping the smallest packet_id.
    The full stream is never materialized. Each scanned segment is reduced to its prefix and suffix,
    the only places where a new match can occur, and adjacent segments are merged hierarchically.
    """
    segments = _scan_segments(packets)
    segments = _merge_adjacent_segments(segments, shiftright("place", _BITS_PER_STEP))
    segments = _merge_adjacent_segments(segments, shiftright("place", _BITS_PER_STEP))
    # Only one row per 4 GiB of each connection remains, so the final steps can share a shuffle.
    segments = segments.repartition(*_CONNECTION)
    segments = _merge_adjacent_segments(segments, shiftright("place", _BITS_PER_STEP))
    connections = _merge_adjacent_segments(segments, lit(0))

    sids = posexplode(lit([rule.sid for rule in CONTENT_RULES]).cast("array<long>"))
    per_rule = connections.select("*", sids.alias("bit", "sid"))
    split_only = getbit("found_alone", "bit") == 0
    return per_rule.filter(getbit("found", "bit") == 1).select(
        *_CONNECTION, "sid", "segment_count", split_only.alias("split_only")
    )


def _scan_segments(packets: DataFrame) -> DataFrame:
    segments = packets.filter(is_web() & (col("payload") != ""))
    segments = segments.dropna(subset=[*_CONNECTION, "tcp_seq"])
    text = col("text")
    summary = struct(
        _boundary_text(text).alias("borders"), _rule_bitmask(text).alias("found")
    )
    return (
        segments.withColumn("text", fold_ascii(col("payload")))
        .withColumn("summary", summary)
        .groupBy(*_CONNECTION, col("tcp_seq").alias("place"))
        .agg(min_by("summary", "packet_id").alias("summary"))
        .select(
            *_CONNECTION,
            "place",
            "summary.*",
            col("summary.found").alias("found_alone"),
            lit(1).alias("segment_count"),
        )
    )


def _merge_adjacent_segments(segments: DataFrame, seq_bucket: Column) -> DataFrame:
    sorted_segments = sort_array(collect_list(struct("place", "borders")))
    merged = segments.groupBy(*_CONNECTION, seq_bucket.alias("wider_place")).agg(
        array_join(sorted_segments["borders"], "").alias("text"),
        bit_or("found").alias("found"),
        bit_or("found_alone").alias("found_alone"),
        F.sum("segment_count").alias("segment_count"),
    )
    return merged.select(
        *_CONNECTION,
        col("wider_place").alias("place"),
        _boundary_text(col("text")).alias("borders"),
        col("found").bitwiseOR(_rule_bitmask(col("text"))).alias("found"),
        "found_alone",
        "segment_count",
    )


def _rule_bitmask(lowercase_text: Column) -> Column:
    """Return a bitmask with bit i set if the i-th content rule matches."""
    match_flags = (
        lowercase_text.contains(rule.text).cast("long") for rule in CONTENT_RULES
    )
    return sum(flag * 2**bit for bit, flag in enumerate(match_flags))


def _boundary_text(text: Column) -> Column:
    """Replace the middle of a long string with a newline, which no rule's text contains."""
    truncated = concat_ws(
        "\n", left(text, lit(_OVERLAP_CHARS)), right(text, lit(_OVERLAP_CHARS))
    )
    return when(char_length(text) > 2 * _OVERLAP_CHARS, truncated).otherwise(text)
