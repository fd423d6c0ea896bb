"""Convert MAC and IPv4 addresses to integers. Malformed input yields null, never an error or zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    conv,
    format_string,
    lit,
    shiftright,
    split_part,
    substring_index,
    translate,
    when,
)

from fleetgauge.functions.numbers import bit_length

IPV4_BITS = 32

_MAC_PATTERN = r"\A[:.-]*+(?:[0-9A-Fa-f][:.-]*+){12}\z"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_DOTTED_QUAD_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_IPV4_PATTERN = rf"\A{_DOTTED_QUAD_PATTERN}\z"
_CIDR_PATTERN = rf"\A{_DOTTED_QUAD_PATTERN}/(?:3[0-2]|[0-2]?[0-9])\z"


def is_mac(mac: Column) -> Column:
    """Check whether the string is exactly 12 hex digits, ignoring ':', '-' and '.'."""
    return mac.rlike(_MAC_PATTERN)


def mac_to_int(mac: Column) -> Column:
    """Convert a MAC address to its 48-bit value, regardless of case or separators."""
    return when(is_mac(mac), conv(translate(mac, ":-.", ""), 16, 10).cast("long"))


def _dotted_quad_to_long(text: Column) -> Column:
    octets = (split_part(text, lit("."), lit(position)) for position in (4, 3, 2, 1))
    return sum(
        octet.try_cast("long") * 256**power for power, octet in enumerate(octets)
    )


def ipv4_to_int(address: Column) -> Column:
    """Convert a dotted-quad IPv4 address to its 32-bit value."""
    return when(address.rlike(_IPV4_PATTERN), _dotted_quad_to_long(address))


def is_cidr(prefix: Column) -> Column:
    """Check whether the string is an IPv4 address followed by /0 to /32."""
    return prefix.rlike(_CIDR_PATTERN)


def prefix_length(prefix: Column) -> Column:
    return when(is_cidr(prefix), substring_index(prefix, "/", -1).try_cast("int"))


def prefix_network(prefix: Column) -> Column:
    """Return a CIDR prefix's network address as an integer, ignoring any host bits."""
    address = _dotted_quad_to_long(substring_index(prefix, "/", 1))
    return network_address(address, prefix_length(prefix))


def enclosing_prefix(min_address: Column, max_address: Column) -> Column:
    """Return the smallest CIDR block containing both integer addresses, as a string."""
    length = IPV4_BITS - bit_length(min_address.bitwiseXOR(max_address))
    octets = (
        shiftright(network_address(min_address, length), bits) % 256
        for bits in (24, 16, 8, 0)
    )
    return when(length.isNotNull(), format_string("%d.%d.%d.%d/%d", *octets, length))


def network_address(address: Column, length: Column) -> Column:
    """Return the network address of `address` for a prefix of `length` bits."""
    return clear_low_bits(address, IPV4_BITS - length)


def clear_low_bits(number: Column, bits: Column) -> Column:
    return call_function("shiftleft", call_function("shiftright", number, bits), bits)
