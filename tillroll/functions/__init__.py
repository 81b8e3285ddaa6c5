"""Column expressions shared by the jobs: text parsing and exact decimal rounding."""

from tillroll.functions.decimals import margin_pct, round_mean, round_ratio
from tillroll.functions.parse import (
    int_literal, is_int_literal, is_plain_decimal, iso_date, natural_key, plain_decimal, yn_flag,
)

__all__ = ["int_literal", "is_int_literal", "is_plain_decimal", "iso_date", "margin_pct",
           "natural_key", "plain_decimal", "round_mean", "round_ratio", "yn_flag"]
