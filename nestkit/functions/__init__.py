"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from nestkit.functions.rounding import round_value, round_half_up, round_python, round_scaled
from nestkit.functions.arith import safe_ratio, density, utc_day, utc_hour_start

__all__ = [
    "round_value",
    "round_half_up",
    "round_python",
    "round_scaled",
    "safe_ratio",
    "density",
    "utc_day",
    "utc_hour_start",
]
