"""Tests for address, payload text and time functions. The malformed values are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timezone
from ipaddress import ip_network

from pyspark.sql.functions import col

from fleetgauge.functions import addresses, text, times
from fleetgauge.functions.times import HOUR, TimeWindow
from tests.builders import MICROSECOND, at
from tests.compare import assert_rows


def assert_function_results(
    spark, function, expected: dict, column_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in expected], f"value {column_type}")
    assert_rows(df.withColumn("result", function(col("value"))), expected.items())


def test_mac_to_int_returns_same_value_for_all_formats(spark):
    variants = (
        "fa:16:3e:00:03:e7",
        "FA-16-3E-00-03-E7",
        "fa16.3e00.03e7",
        "fa163e0003e7",
    )
    assert_function_results(
        spark, addresses.mac_to_int, dict.fromkeys(variants, 274973436412903)
    )


def test_mac_to_int_returns_null_for_malformed_input(spark):
    invalid = (
        "zz:16",
        "",
        None,
        "fa:16:3e:00:03",
        "fa:16:3e:00:03:e7\n",
        " fa:16:3e:00:03:e7",
    )
    assert_function_results(spark, addresses.mac_to_int, dict.fromkeys(invalid))


def test_ipv4_to_int(spark):
    valid = {"0.0.0.0": 0, "010.0.00.1": 167772161, "255.255.255.255": 2**32 - 1}
    invalid = ("10.0.0.256", "10.0.0", "10.0.0.0001", "::1", "10.0.0.1\n", "", None)
    assert_function_results(
        spark, addresses.ipv4_to_int, valid | dict.fromkeys(invalid)
    )


def test_prefixes_ignore_host_bits(spark):
    prefixes = [f"203.77.113.201/{length}" for length in range(33)]
    networks = {prefix: int(ip_network(prefix, strict=False)[0]) for prefix in prefixes}
    assert_function_results(
        spark,
        addresses.prefix_network,
        networks | {"10.0.0.0/33": None, "10.0.0.0": None},
    )


def test_case_folding_is_ascii_only(spark):
    assert_function_results(
        spark, text.fold_ascii, {"InJECT": "inject", "İNJÉCT": "İnjÉct", None: None}
    )


def test_case_insensitive_matching_is_ascii_only(spark):
    expected = {"A.K!": True, "a.\N{KELVIN SIGN}": False, "a-k": False, None: None}
    assert_function_results(
        spark, lambda value: text.contains_ignore_case(value, "a.k"), expected
    )


def test_percent_escapes_are_decoded_once(spark):
    def decode(match: re.Match) -> str:
        code = int(match[1], 16)
        return chr(code) if 0x20 <= code <= 0x7E else match[0]

    rng = random.Random(1)
    targets = ["".join(rng.choices("%%%2257eEF1+é", k=12)) for _ in range(500)]
    expected = {
        target: re.sub("%([0-9A-Fa-f]{2})", decode, target) for target in targets
    }
    assert_function_results(
        spark, text.decode_percent_escapes, expected | {"%2569": "%69"}
    )


def test_hour_and_date_truncation_use_utc(spark):
    before_epoch = times.EPOCH - MICROSECOND
    hours = {at() - MICROSECOND: at(-60), at(): at(), before_epoch: times.EPOCH - HOUR}
    assert_function_results(spark, times.hour_start, hours, "timestamp")
    dates = {at() - MICROSECOND: date(2024, 12, 31), before_epoch: date(1969, 12, 31)}
    assert_function_results(spark, times.utc_date, dates, "timestamp")


def test_timestamp_parsing_assumes_utc_unless_zone_is_given(spark):
    variants = (
        "2025-01-01 00:30:00",
        "2025-01-01T00:30:00Z",
        "2025-01-01T02:30:00+02:00",
    )
    assert_function_results(
        spark, times.parse_utc, dict.fromkeys(variants, at(30)) | {"soon": None}
    )


def test_window_end_defaults_to_now():
    window = TimeWindow.ending(None, HOUR)
    assert window.end - window.start == HOUR
    assert window.end.microsecond == 0
    assert abs(datetime.now(timezone.utc) - window.end) < times.MINUTE


def test_window_widens_to_hour_boundaries():
    assert TimeWindow(at(-30), at(60)).widened(HOUR) == TimeWindow(
        at(-60), at(120) - MICROSECOND
    )
