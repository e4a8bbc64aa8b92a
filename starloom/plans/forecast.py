"""Monthly sales forecasts by product category.

Spark sums the fact to one row for each category and month; each category's short series is
then forecast by itself. Several simple methods compete: each forecasts months that
are already known, from the months before them, and the one with the smallest error is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AHEAD = 3     # months forecast, and months kept for the test
_YEAR = 12
_TRIALS = 12  # latest months from which the methods are tried out


def _mean_of(months: int) -> Callable[[np.ndarray, int], np.ndarray]:
    return lambda past, ahead: np.full(ahead, past[-months:].mean())


def _smoothed(past: np.ndarray, ahead: int, weight: float = 0.4) -> np.ndarray:
    """Exponential smoothing: recent months count more."""
    weights = (1 - weight) ** np.arange(len(past))[::-1]
    return np.full(ahead, (past * weights).sum() / weights.sum())


def _seasonal(past: np.ndarray, ahead: int) -> np.ndarray:
    """The same months a year ago, scaled by how the last six months compare with a year earlier."""
    if len(past) < _YEAR + 6:
        return _mean_of(_YEAR)(past, ahead)
    before = past[-_YEAR - 6:-_YEAR].mean()
    growth = past[-6:].mean() / before if before > 0 else 1.0
    return past[-_YEAR:][np.arange(ahead) % _YEAR] * np.clip(growth, 0.2, 5.0)


def _half_seasonal(past: np.ndarray, ahead: int) -> np.ndarray:
    return (_seasonal(past, ahead) + _mean_of(_YEAR)(past, ahead)) / 2


METHODS = (_mean_of(_YEAR), _mean_of(6), _mean_of(3), _smoothed, _seasonal, _half_seasonal)


def forecast(past: np.ndarray, ahead: int = AHEAD) -> np.ndarray:
    """The next ``ahead`` values of a monthly series; zeros when nothing is known."""
    if not len(past):
        return np.zeros(ahead)
    starts = range(max(_YEAR, len(past) - _TRIALS), len(past))
    errors = [sum(np.abs(method(past[:t], ahead)[:len(past) - t] - past[t:t + ahead]).sum() for t in starts)
              for method in METHODS]
    return METHODS[int(np.argmin(errors))](past, ahead)


def forecast_groups(monthly: DataFrame, group: str, ahead: int = AHEAD) -> DataFrame:
    """Forecast each group's monthly ``sales``, with a test on the last known months.

    ``monthly`` has one row for a group and ``number`` (months since year 0) with sales; months
    without a row count as 0. The last month of all groups ends the known ones. Returns for each
    group the last ``ahead`` known months (part 'test', forecast only from months before them)
    and the ``ahead`` months after (part 'future', ``actual`` is NULL).
    """
    last = monthly.agg(F.max("number")).scalar()
    kind = monthly.schema[group].dataType.simpleString()

    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        first, end = int(rows["number"].min()), int(rows["last"].iloc[0])
        series = np.zeros(max(end - first + 1, ahead))
        series[rows["number"].to_numpy() - end - 1] = rows["sales"].to_numpy()
        return pd.DataFrame({
            group: rows[group].iloc[0], "number": np.arange(end - ahead + 1, end + ahead + 1),
            "part": ["test"] * ahead + ["future"] * ahead, "actual": [*series[-ahead:], *[None] * ahead],
            "forecast": np.concatenate([forecast(series[:-ahead], ahead), forecast(series, ahead)])})

    schema = f"`{group}` {kind}, number long, part string, actual double, forecast double"
    return monthly.withColumn("last", last).groupBy(group).applyInPandas(of_group, schema).select(
        group, F.make_date(F.expr("int(number DIV 12)"), F.expr("int(number % 12 + 1)"), F.lit(1)).alias("month"),
        "part", "actual", "forecast")


def category_forecast(sales: DataFrame) -> DataFrame:
    """Forecast of each product category, from facts joined to their products."""
    key = F.col("DateKey")
    number = F.expr("DateKey DIV 10000 * 12 + DateKey DIV 100 % 100 - 1").cast("long")
    monthly = sales.where(key.isNotNull()).groupBy("ProductCategoryName", number.alias("number")).agg(
        F.sum("SalesAmount").alias("sales"))
    return forecast_groups(monthly, "ProductCategoryName")
