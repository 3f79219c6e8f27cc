"""Column expressions shared by the operators (all JVM built-ins)."""

from demandkit.functions.dates import (
    day_of_week,
    iso_week,
    iso_year,
    leap_day_of_year,
    season_from_one,
    season_from_zero,
    to_day,
    week_of_month,
    week_start,
)
from demandkit.functions.numeric import ratio, round_half_even, round_half_up

__all__ = [
    "day_of_week", "iso_week", "iso_year", "leap_day_of_year", "season_from_one", "season_from_zero",
    "to_day", "week_of_month", "week_start", "ratio", "round_half_even", "round_half_up",
]
