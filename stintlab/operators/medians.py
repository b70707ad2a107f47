"""Scalable per-group medians that, unlike approximate percentiles, don't depend on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.operators.keyed import join_null_safe
from stintlab.session import checkpoint

_BAND_BITS = 16

# True if a bucket of ``size`` sorted values, with cumulative count ``through``, has a middle value.
_CONTAINS_MEDIAN = "through >= (n + 1) div 2 AND through - size <= n div 2"


def quantize_sql(expression: str, step: float, bits: int) -> str:
    """Return SQL that rounds a number to ``step``, or to ``bits`` significant bits if coarser.

    Values are never clipped, and each doubling of the range adds only ``2 ** (bits - 1)`` levels.
    """
    scaled = f"double({expression}) / {step}"
    unit = f"pow(2, greatest(floor(log2(greatest(abs({scaled}), 1))) - {bits - 1}, 0))"
    return f"(rint({scaled} / {unit}) * {unit} * {step})"


def rounded_median(expression: str, step: float) -> Column:
    """Return the median of values quantized to ``step`` and 14 bits by :func:`quantize_sql`.

    The aggregation buffer holds one count per distinct value, so it does not grow with row count.
    """
    return F.expr(f"median({quantize_sql(expression, step, 14)})")


def median_and_mean(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's count ``n``, exact ``median`` and ``mean`` of a non-null integer column.

    Spark's built-in median collects a group's distinct values in one task. This instead counts
    values in bands of 65,536 consecutive integers and sorts only the bands containing the median.
    """
    value = F.col(column)
    histogram = checkpoint(df.groupBy(*keys, column).agg(F.count("*").alias("size")))
    histogram = histogram.withColumn("band", F.shiftright(column, _BAND_BITS))

    group_window = Window.partitionBy(*keys)
    bands = histogram.groupBy(*keys, "band").agg(
        F.sum("size").alias("size"),
        F.sum(value.cast("decimal(19,0)") * F.col("size")).alias("total"),
    )
    median_bands = (
        bands.withColumns(
            {
                "through": F.sum("size").over(group_window.orderBy("band")),
                "n": F.sum("size").over(group_window),
                "total": F.sum("total").over(group_window),
            }
        )
        .filter(_CONTAINS_MEDIAN)
        .selectExpr(
            *keys, "band", "through - size AS before", "n", "double(total) / n AS mean"
        )
    )

    band_window = Window.partitionBy(*keys, "band").orderBy(column)
    return (
        join_null_safe(histogram, median_bands, [*keys, "band"])
        .withColumn("through", F.col("before") + F.sum("size").over(band_window))
        .filter(_CONTAINS_MEDIAN)
        .groupBy(*keys, "n", "mean")
        .agg(F.avg(value).alias("median"))
    )
