"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from candela.functions.columns import (
    BAR_COLUMNS,
    HASH_SPLIT_CUTOFF,
    HASH_SPLIT_SEED,
    PRICE_COLUMNS,
    clean_prices,
    close_turnover,
    hash_split_is_train,
    is_placeholder,
    mean_price,
    normalized_ticker,
    traded_value,
    utc_day,
    without_nan,
    year_text,
)

__all__ = [
    "BAR_COLUMNS",
    "HASH_SPLIT_CUTOFF",
    "HASH_SPLIT_SEED",
    "PRICE_COLUMNS",
    "clean_prices",
    "close_turnover",
    "hash_split_is_train",
    "is_placeholder",
    "mean_price",
    "normalized_ticker",
    "traded_value",
    "utc_day",
    "without_nan",
    "year_text",
]
