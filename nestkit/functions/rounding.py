"""The three rounding rules the density reports use.

``half_up``  rounds half away from zero on the shortest decimal form of the
             double, as SQL ``round`` does (0.125, 2.675, 1.005 give 0.13, 2.68, 1.01).
``python``   rounds the exact binary value with ties to even, as ``printf %.2f``
             does (0.12, 2.67, 1.0).
``scaled``   computes ``floor(x * 10^d + 0.5) / 10^d`` in double arithmetic
             (0.13, 2.68, 1.0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("half_up", "python", "scaled")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int = 2) -> Column:
    return F.round(_col(c), digits)


def round_python(c, digits: int = 2) -> Column:
    pattern = "0." + "0" * digits if digits > 0 else "0"
    text = F.call_function("format_number", _col(c), F.lit(pattern))
    return text.cast("double")


def round_scaled(c, digits: int = 2) -> Column:
    scale = F.lit(float(10**digits))
    x = _col(c) * scale + F.lit(0.5)
    # SQL floor returns a long, which large doubles don't fit; taking off the remainder stays exact.
    rest = x % F.lit(1.0)
    floor = x - rest - F.when(rest < 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.nanvl(floor, x) / scale


def round_value(c, digits: int = 2, mode: str = "half_up") -> Column:
    if mode == "half_up":
        return round_half_up(c, digits)
    if mode == "python":
        return round_python(c, digits)
    if mode == "scaled":
        return round_scaled(c, digits)
    raise ValueError(f"unknown rounding mode {mode!r}; expected one of {MODES}")
