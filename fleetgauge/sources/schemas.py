"""Schema definitions and validation for all inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()

# (actual, expected) type pairs that cast losslessly. Timestamps without a time zone are UTC.
_LOSSLESS_CASTS = {(_INT, _LONG), (TimestampNTZType(), _TIME)}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "samples": _schema(
        resource_id=_TEXT,
        counter_name=_TEXT,
        counter_type=_TEXT,
        counter_volume=_DOUBLE,
        ts=_TIME,
        recorded_at=_TIME,
    ),
    "flows": _schema(
        src_mac=_TEXT, dst_mac=_TEXT, bandwidth=_DOUBLE, ts=_TIME, recorded_at=_TIME
    ),
    "packets": _schema(
        packet_id=_LONG,
        src_ip=_TEXT,
        src_port=_INT,
        dst_ip=_TEXT,
        dst_port=_INT,
        dst_mac=_TEXT,
        protocol=_TEXT,
        tcp_flags=_TEXT,
        tcp_seq=_LONG,
        frame_bytes=_INT,
        payload=_TEXT,
        ts=_TIME,
        recorded_at=_TIME,
    ),
    "vm_info": _schema(
        rid=_TEXT,
        project=_TEXT,
        user_name=_TEXT,
        hostname=_TEXT,
        region_name=_TEXT,
        instance_type=_TEXT,
        vcpus=_INT,
        image=_TEXT,
    ),
    "rid_to_id": _schema(id=_LONG, rid=_TEXT),
    "mac_to_rid": _schema(mac=_TEXT, rid=_TEXT),
    "vm_groups": _schema(rid=_TEXT, group_id=_LONG),
    "allow_rules": _schema(
        rule_id=_LONG,
        group_id=_LONG,
        protocol=_TEXT,
        port_min=_INT,
        port_max=_INT,
        remote_ip_prefix=_TEXT,
    ),
    "inspect_rules": _schema(
        sid=_LONG,
        rule_action=_TEXT,
        protocol=_TEXT,
        dst_port=_INT,
        tcp_flags=_TEXT,
        match_text=_TEXT,
        ignore_case=_FLAG,
        rate_count=_INT,
        rate_seconds=_INT,
        msg=_TEXT,
    ),
    "packet_labels": _schema(packet_id=_LONG, hostile=_INT),
}

# Tables that collectors continuously append to. The others describe the cloud's current state.
LOG_TABLES = ("samples", "flows", "packets")


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise `SchemaError` for missing columns or incompatible types. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif (
            actual != field.dataType and (actual, field.dataType) not in _LOSSLESS_CASTS
        ):
            expected = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
