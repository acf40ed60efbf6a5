"""Column expressions shared by the operators: money, text and time."""

from tally.functions.money import cents_text, money, parse_amount_text, signed_amount, total
from tally.functions.text import translate_op, trim_space
from tally.functions.time import epoch_second, hour_bucket, iso_utc_millis, utc_day, year_month

__all__ = [
    "cents_text",
    "epoch_second",
    "hour_bucket",
    "iso_utc_millis",
    "money",
    "parse_amount_text",
    "signed_amount",
    "total",
    "translate_op",
    "trim_space",
    "utc_day",
    "year_month",
]
