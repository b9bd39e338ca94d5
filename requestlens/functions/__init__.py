"""Column expressions shared by the plans; all are built-in Spark functions."""

from requestlens.functions.columns import (
    category_key,
    category_label,
    category_name,
    contains_action,
    date_key,
    key_day_of_year,
    key_month,
    key_month_day,
    key_to_date,
    key_year,
    location_key,
    loose_text,
    normalize_category,
    parse_coordinate,
    parse_day,
    parse_instant,
    percentage,
    split_text,
    week_start,
)

__all__ = [
    "category_key",
    "category_label",
    "category_name",
    "contains_action",
    "date_key",
    "key_day_of_year",
    "key_month",
    "key_month_day",
    "key_to_date",
    "key_year",
    "location_key",
    "loose_text",
    "normalize_category",
    "parse_coordinate",
    "parse_day",
    "parse_instant",
    "percentage",
    "split_text",
    "week_start",
]
