"""Indicator (one-hot) columns for a categorical column.

Give ``values`` to fix the indicators, whether or not they occur. Otherwise the
distinct values are found with one aggregation and only that list reaches the
driver; ``max_values`` guards against a free-text column exploding the schema.
Indicators are plain int columns named ``<column>_<value>``, appended in value
order; the source column is dropped. NULL and unlisted values give all zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hot(df: DataFrame, column: str, max_values: int = 100, values: list | None = None) -> DataFrame:
    if values is None:
        values = sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct()
                        .limit(max_values + 1).collect())
        if len(values) > max_values:
            raise ValueError(f"{column} has more than {max_values} distinct values")
    indicators = [F.col(column).eqNullSafe(F.lit(v)).cast("int").alias(f"{column}_{v}") for v in values]
    return df.select(*[c for c in df.columns if c != column], *indicators)
