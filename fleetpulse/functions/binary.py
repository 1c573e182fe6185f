"""8-byte big-endian codecs for wide-column exports.

Keys and cells of the legacy statistics export are 8-byte big-endian signed
longs or IEEE-754 doubles.  Decoding goes through the hex text of the bytes;
doubles convert their bit pattern with ``java.lang.Double`` via ``reflect``.
A value that is not exactly 8 bytes decodes to null.
"""

from pyspark.sql import Column, functions as F


def be_bytes_to_long(b: Column) -> Column:
    return F.when(F.octet_length(b) == 8,
                  F.conv(F.hex(b), 16, -10).cast("bigint"))


def be_bytes_to_double(b: Column) -> Column:
    bits = be_bytes_to_long(b)
    return F.when(bits.isNotNull(),
                  F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits)
                  .cast("double"))


def long_to_be_bytes(x: Column) -> Column:
    """Two's-complement big-endian bytes of a long (``hex`` of a negative
    long already yields 16 digits)."""
    return F.when(x.isNotNull(), F.unhex(F.lpad(F.hex(x.cast("bigint")), 16, "0")))


def double_to_be_bytes(x: Column) -> Column:
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"),
                     x.cast("double")).cast("bigint")
    return F.when(x.isNotNull(), long_to_be_bytes(bits))
