"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from starmart.functions.cleaning import (
    clean_text,
    date_key,
    month_name,
    parse_export_number,
    parse_mdy_date,
    to_money,
    to_rating,
    valid_number_literal,
)

__all__ = [
    "clean_text", "date_key", "month_name", "parse_export_number", "parse_mdy_date",
    "to_money", "to_rating", "valid_number_literal",
]
