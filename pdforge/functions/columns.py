"""Column expressions shared by the jobs.

Spark runs in ANSI mode: dividing by zero raises, and NaN compares above every
number (so ``NaN > 700`` is true).  The helpers below make missing values and
IEEE arithmetic explicit.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the int, bigint and double columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nan_as_null(c: Column) -> Column:
    """NaN becomes null; every other value is kept."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nans_to_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into null in the double columns (all of them by default)."""
    targets = set(columns if columns is not None else double_columns(df))
    return df.select(*[nan_as_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def ieee_divide(num: Column, den: Column) -> Column:
    """Floating-point division with IEEE results: x/0 is +-inf, 0/0 is NaN.

    Null in either input gives null, like plain division.
    """
    inf = F.lit(float("inf"))
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num.cast("double") / den)
        .when(num > 0, inf)
        .when(num < 0, -inf)
        .otherwise(F.lit(float("nan")))
    )


def fico_class(score: Column) -> Column:
    """Credit-score class: >= 750 excellent, >= 700 good, otherwise poor.

    A null or NaN score is 'poor'.
    """
    s = nan_as_null(score)
    return F.when(s >= 750, "excellent").when(s >= 700, "good").otherwise("poor")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def normal_two_sided_p(z: float | None) -> float | None:
    """Two-sided normal tail probability 2 * (1 - Phi(|z|)) for a Python float."""
    if z is None or (isinstance(z, float) and math.isnan(z)):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p_udf(z: pd.Series) -> pd.Series:
    """Vectorised two-sided normal tail probability; Spark SQL has no erf."""
    return z.map(lambda v: None if pd.isna(v) else math.erfc(abs(v) / math.sqrt(2.0))).astype("float64")
