"""Column expressions for text fields of the flight exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a JVM String.trim() strips: every code point up to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A base-10 integer with an optional sign; leading zeros allowed.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def jvm_trim(col: Column | str) -> Column:
    """Strip characters up to U+0020 at both ends, as ``String.trim`` does.

    ``F.trim`` strips only spaces, so tabs and the carriage return that some
    exports keep at the end of every line would survive it.
    """
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_CONTROL, "")


def int32_or_null(col: Column | str) -> Column:
    """Parse base-10 32-bit integer text; null for anything else.

    The pattern rules out forms a cast would accept (decimals, exponents);
    ``try_cast`` then rejects values outside the 32-bit range.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def month_folder(path: Column | str) -> Column:
    """The name of the folder holding a file: ``2030-12`` for ``.../2030-12/chunk-001.csv``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.split_part(c, F.lit("/"), F.lit(-2))


def clean_code(col: Column | str) -> Column:
    """An airport code as keyed in: spaces trimmed, upper-cased, empty as null."""
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c != "", c)


def string_hash32(col: Column | str) -> Column:
    """The JVM's ``String.hashCode``: ``h = 31 * h + c`` over UTF-16 units, in signed 32-bit arithmetic.

    Places text keys where a hash partitioner over plain JVM strings puts them.
    """
    units = F.encode(F.col(col) if isinstance(col, str) else col, "UTF-16BE")
    starts = F.when(F.length(units) > 0, F.sequence(F.lit(1), F.length(units), F.lit(2))).otherwise(F.array().cast("array<int>"))
    unit = lambda at: F.conv(F.hex(F.substring(units, at, F.lit(2))), 16, 10).cast("bigint")
    low = F.aggregate(starts, F.lit(0).cast("bigint"), lambda h, at: (h * 31 + unit(at)).bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.when(units.isNotNull(), F.when(low >= 1 << 31, low - (1 << 32)).otherwise(low).cast("int"))
