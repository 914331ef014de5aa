"""Identifier and address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lower-case canonical UUID: 8-4-4-4-12 hexadecimal digits.
LOWER_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# Any-case UUID, used when masking identifiers inside free text and paths.
ANY_UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
# Dotted-quad IPv4 with every part 0-255.
IPV4 = r"^(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}$"
IPV4_LOOSE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ipv4_number(ip: Column) -> Column:
    """IPv4 text as a number a*2^24 + b*2^16 + c*2^8 + d, null otherwise."""
    s = F.trim(ip)
    parts = [F.regexp_extract(s, IPV4_LOOSE, i).try_cast("bigint") for i in range(1, 5)]
    ok = s.rlike(IPV4_LOOSE)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value)
