"""Column expressions shared by the staging, feature and report jobs.

Every helper returns a `Column` built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation and never cross into Python.
"""

from uptake.functions.dates import (
    decode_birth_gender,
    decode_birth_age,
    days_between,
    month_boundaries,
    parse_date_prefix,
    parse_yymmdd,
)
from uptake.functions.numbers import (
    exact_money,
    format_percent,
    lenient_double,
    lenient_int,
    round4,
    safe_ratio,
    with_default,
)

__all__ = [
    "decode_birth_age",
    "decode_birth_gender",
    "days_between",
    "exact_money",
    "format_percent",
    "lenient_double",
    "lenient_int",
    "month_boundaries",
    "parse_date_prefix",
    "parse_yymmdd",
    "round4",
    "safe_ratio",
    "with_default",
]
