"""Time series and quantiles from pre-aggregated rows.

The window functions here process at most one row per group and day, so partition size is bounded by the
date range regardless of a group's original row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.measures import sum_columns


def explode_level_changes(*changes: tuple[Column, dict[str, int]]) -> Column:
    """Explode each `(day, {level: delta})` into a row with a `day` column and one column per level.

    A null day means that the change does not occur; `accumulate_daily_levels` ignores it.
    """
    levels = list(dict.fromkeys(level for _, deltas in changes for level in deltas))
    structs = (
        F.struct(
            day.alias("day"),
            *(F.lit(deltas.get(level, 0)).alias(level) for level in levels),
        )
        for day, deltas in changes
    )
    return F.inline(F.array(*structs))


def accumulate_daily_levels(
    changes: DataFrame, by: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Compute running totals of deltas for each `as_of` day from a group's first change through `end_date`.

    An asset that is fresh for 30 days needs only two input rows, an increment and a decrement, rather than
    30. Deltas before `start_date` are included in that day's total.

    Args:
        changes: The `by` columns, `day`, and one column of deltas per level.
    """
    levels = [name for name in changes.columns if name not in (*by, "day")]
    daily_deltas = (
        changes.filter(F.col("day") <= F.lit(end_date))
        .groupBy(*by, F.greatest("day", F.lit(start_date)).alias("day"))
        .agg(*sum_columns(*levels))
    )
    window = Window.partitionBy(*by).orderBy("day")
    interval_end = F.coalesce(
        F.lead("day").over(window), F.date_add(F.lit(end_date), 1)
    )
    intervals = daily_deltas.select(
        *by,
        "day",
        F.datediff(interval_end, "day").alias("n_days"),
        *(F.sum(level).over(window).alias(level) for level in levels),
    )
    daily_df = intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1))
    )
    return daily_df.select(*by, F.date_add("day", "offset").alias("as_of"), *levels)


class DayHistogram:
    """Compute exact quantiles from a histogram of durations in days.

    Call `accumulate` on the histogram, then use `median` and `quantile` as aggregate expressions. Rows with
    a null duration are ignored.
    """

    def __init__(self, days: str, count: str) -> None:
        self._days = F.col(days)
        self._count = F.when(self._days.isNotNull(), F.col(count))

    def accumulate(self, histogram: DataFrame, by: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*by)
        return histogram.withColumns(
            {
                "_up_to_here": F.sum(self._count).over(window.orderBy(self._days)),
                "_in_all": F.sum(self._count).over(window),
            }
        )

    def quantile(self, probability: Fraction) -> Column:
        """Return the smallest duration whose cumulative relative frequency is at least `probability`."""
        meets_quantile = (
            F.col("_up_to_here") * probability.denominator
            >= F.col("_in_all") * probability.numerator
        )
        return F.min(F.when(meets_quantile, self._days))

    def median(self) -> Column:
        """Return the middle value, or the mean of the two middle values."""
        upper_median = F.min(
            F.when(F.col("_up_to_here") * 2 > F.col("_in_all"), self._days)
        )
        return (self.quantile(Fraction(1, 2)) + upper_median) / 2
