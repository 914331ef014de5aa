"""Text masking and matching expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.ids import ANY_UUID

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
HEX_RUN = r"[0-9a-fA-F]{8,}"
DIGIT_RUN = r"[0-9]+"


def mask_message(msg: Column) -> Column:
    """Group-able error text: trailing space cut, then UUIDs, e-mails, hex runs, digits masked."""
    m = F.regexp_replace(msg, r"\s+$", "")
    m = F.regexp_replace(m, ANY_UUID, "<uuid>")
    m = F.regexp_replace(m, EMAIL, "<email>")
    m = F.regexp_replace(m, HEX_RUN, "<hex>")
    return F.regexp_replace(m, DIGIT_RUN, "<n>")


def version_parts(version: Column) -> Column:
    """Dotted version as an integer array so that 2.10.0 sorts after 2.9.4."""
    return F.transform(F.split(version, r"\."), lambda p: F.regexp_extract(p, r"^(\d+)", 1)
                       .try_cast("int"))
