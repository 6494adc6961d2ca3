"""Column expressions: text cleaning, strict parsers, exact ratios and buckets."""

from revcycle.functions.buckets import age_band, ageing_bucket, payment_bucket
from revcycle.functions.parse import (
    FALSE_WORDS, NULL_TOKENS, TRUE_WORDS, clean_text, is_plain_decimal, null_tokens,
    parse_bool, parse_date, parse_money, parse_whole, raw_key,
)
from revcycle.functions.ratios import money_sum, rounded_mean, rounded_ratio, zero_if_null

__all__ = [
    "FALSE_WORDS", "NULL_TOKENS", "TRUE_WORDS", "age_band", "ageing_bucket", "clean_text",
    "is_plain_decimal", "money_sum", "null_tokens", "parse_bool", "parse_date", "parse_money",
    "parse_whole", "payment_bucket", "raw_key", "rounded_mean", "rounded_ratio", "zero_if_null",
]
