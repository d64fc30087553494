"""Column expressions used across the warehouse jobs."""

from marquee.functions.values import (
    LIST_SEPARATOR,
    NOT_AVAILABLE,
    UNKNOWN_DISTRIBUTOR,
    known_distributor,
    floor_divide,
    is_series,
    month_label,
    not_available_to_null,
    parse_day_date,
    parse_decimal,
    parse_integer,
    parse_money,
    parse_runtime,
    parse_votes,
    parse_year_range,
    rating_to_percent,
    rounded_mean,
    score_to_percent,
    split_list,
)

__all__ = [
    "LIST_SEPARATOR",
    "NOT_AVAILABLE",
    "UNKNOWN_DISTRIBUTOR",
    "known_distributor",
    "floor_divide",
    "is_series",
    "month_label",
    "not_available_to_null",
    "parse_day_date",
    "parse_decimal",
    "parse_integer",
    "parse_money",
    "parse_runtime",
    "parse_votes",
    "parse_year_range",
    "rating_to_percent",
    "rounded_mean",
    "score_to_percent",
    "split_list",
]
