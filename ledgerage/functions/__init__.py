"""Column expressions shared by the reports."""

from ledgerage.functions.buckets import BUCKETS, age_in_days, bucket_columns
from ledgerage.functions.money import MONEY, cent, money, zero_money
from ledgerage.functions.names import display_name

__all__ = [
    "BUCKETS", "age_in_days", "bucket_columns", "cent", "MONEY", "money", "zero_money",
    "display_name",
]
