"""Column-level cleaning and parsing expressions."""

from wellflow.functions.cleaning import (
    SLANT_CODES,
    date_from_mdy,
    date_from_ymd,
    decode_slant,
    digits_long,
    format_mdy,
    format_month_slash,
    format_month_text,
    is_blank,
    is_decimal_text,
    month_from_mdy,
    month_from_my,
    months_between_months,
    normalize_api,
    normalize_name,
    report_number,
    text_or_empty,
    upper_text,
)

__all__ = [
    "SLANT_CODES",
    "date_from_mdy",
    "date_from_ymd",
    "decode_slant",
    "digits_long",
    "format_mdy",
    "format_month_slash",
    "format_month_text",
    "is_blank",
    "is_decimal_text",
    "month_from_mdy",
    "month_from_my",
    "months_between_months",
    "normalize_api",
    "normalize_name",
    "report_number",
    "text_or_empty",
    "upper_text",
]
