"""Build small quote DataFrames for tests from (ticker, price, ...) tuples; every other
field is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tickerflow.schemas import QUOTE_COLUMNS

T0 = dt.datetime(2026, 3, 27, 12, 0, 0)


def quotes(spark: SparkSession, rows, step_ms: int = 100) -> DataFrame:
    """rows: (ticker, price) or (ticker, price, quote_ts); arrival is T0 + i * step_ms, in
    the given order, all on partition 0 with offset i."""
    out = []
    for i, r in enumerate(rows):
        ticker, price = r[0], r[1]
        qts = r[2] if len(r) > 2 else (T0 + dt.timedelta(seconds=i))
        out.append((0, i, T0 + dt.timedelta(milliseconds=step_ms * i), ticker, "Common Stock",
                    "NASDAQ", Decimal(str(price)).quantize(Decimal("0.0001")), "USD", 1000 + i,
                    qts, "case", "description"))
    return spark.createDataFrame(out, QUOTE_COLUMNS)
