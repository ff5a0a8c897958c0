"""Column expressions shared by the loaders and operators. All are built-in Spark SQL functions."""

from tessera.functions.dates import WEEKDAY_NAMES, iso_weekday_name, mdy_date, month_start
from tessera.functions.numeric import euclidean_distance, round_half_up, truncate_to_int
from tessera.functions.text import (
    base_name,
    java_split,
    java_trim,
    strict_double,
    strict_int,
    strict_long,
    tokens,
)

__all__ = [
    "WEEKDAY_NAMES",
    "base_name",
    "euclidean_distance",
    "iso_weekday_name",
    "java_split",
    "java_trim",
    "mdy_date",
    "month_start",
    "round_half_up",
    "strict_double",
    "strict_int",
    "strict_long",
    "tokens",
    "truncate_to_int",
]
