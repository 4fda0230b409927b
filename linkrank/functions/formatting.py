"""Text forms of ranks for human-readable reports.

Two forms are produced:

* ``double_text`` -- the shortest decimal that reads back as the same double,
  in plain notation from 1e-3 up to 1e7 and as ``d.dddE-n`` otherwise, with at
  least one digit after the point (the notation of ``Double.toString`` on
  current JVMs).  JVM 17's own ``Double.toString`` is not always shortest, so
  the digits come from Python's shortest round-trip ``repr``.
* ``half_up_3`` -- three decimals rounded half up on the exact binary value
  (0.0625 gives 0.063, 0.00049 gives 0.000).  Spark's ``round`` and
  ``format_string`` round the shortest decimal, not the binary value.

Both are Arrow-batched pandas UDFs: a small per-value helper inside Spark
tasks, used only for the final report column.
"""

from __future__ import annotations

import decimal
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _double_text(x: float) -> str:
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign, digits, exponent = decimal.Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    # value = 0.d1d2... * 10**point
    point = len(digits) + exponent
    prefix = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return prefix + "0." + "0" * (-point) + ds
        if point >= len(ds):
            return prefix + ds + "0" * (point - len(ds)) + ".0"
        return prefix + ds[:point] + "." + ds[point:]
    mantissa = ds[0] + "." + (ds[1:] or "0")
    return f"{prefix}{mantissa}E{point - 1}"


_THOUSANDTH = decimal.Decimal("0.001")


def _half_up_3(x: float) -> str:
    exact = decimal.Decimal(x)  # the exact binary value, no decimal rounding
    return str(exact.quantize(_THOUSANDTH, rounding=decimal.ROUND_HALF_UP))


@F.pandas_udf(T.StringType())
def double_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip text of each double (see module docstring)."""
    return values.map(lambda v: None if pd.isna(v) else _double_text(float(v)))


@F.pandas_udf(T.StringType())
def half_up_3(values: pd.Series) -> pd.Series:
    """Each double rounded half up to three decimals, as text."""
    return values.map(lambda v: None if pd.isna(v) else _half_up_3(float(v)))
