"""Column expressions: parsing, money, text formatting and scores.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none of them calls back into Python.
"""

from quarry.functions.dates import (epoch_seconds, iso_day, month_key, us_day,
                                    us_timestamp, date_from_epoch, epoch_to_text,
                                    text_to_epoch)
from quarry.functions.money import cents, money_sum, percent, ratio_pct

__all__ = [
    "cents", "date_from_epoch", "epoch_seconds",
    "epoch_to_text", "iso_day", "money_sum", "month_key", "percent",
    "ratio_pct", "text_to_epoch", "us_day",
    "us_timestamp",
]
