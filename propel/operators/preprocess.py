"""Persistable preprocessing stages fitted on training rows and reused for scoring.

Each estimator learns its statistics with one distributed aggregate and keeps
them as stage parameters, so a saved ``PipelineModel`` carries everything a
scoring job needs and scoring rows never change a fitted value.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCols
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLWritable)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_path, scratch_path
from .ranking import values_at_ranks

# Fixed left-closed bins of the two count features.
FREQUENCY_SPLITS = [-math.inf, 0.0, 1.0, 2.0, math.inf]
UNITS_SPLITS = [-math.inf, 0.0, 1.0, 2.0, 3.0, math.inf]
MISSING_CATEGORY = "missing"


class EmptyColumnError(ValueError):
    """A column has no non-missing value to learn a fill value from."""


def _as_double(col: str):
    c = F.col(col).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


class _FillParams(HasInputCols):
    fillValues = Param(Params._dummy(), "fillValues", "fill value per input column",
                       typeConverter=TypeConverters.toListFloat)


class FillValueModel(Model, _FillParams, DefaultParamsReadable, DefaultParamsWritable):
    """Casts the input columns to double and replaces NULL and NaN by fitted values."""

    def __init__(self, inputCols=None, fillValues=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)
        if fillValues is not None:
            self._set(fillValues=fillValues)

    def fill_values(self) -> dict[str, float]:
        return dict(zip(self.getOrDefault("inputCols"), self.getOrDefault("fillValues")))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(_as_double(c), F.lit(v)) for c, v in self.fill_values().items()})


class MaxFillImputer(Estimator, _FillParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill missing values with each column's training maximum (NULL and NaN skipped).

    Recency features are "days since"; a missing recency means "never", so the
    largest observed value is the natural stand-in.
    """

    def __init__(self, inputCols=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, df: DataFrame) -> FillValueModel:
        cols = self.getOrDefault("inputCols")
        row = df.agg(*[F.max(_as_double(c)).alias(c) for c in cols]).first()
        empty = [c for c in cols if row[c] is None]
        if empty:
            raise EmptyColumnError(f"no value to learn a fill value from in {empty}")
        return FillValueModel(inputCols=cols, fillValues=[float(row[c]) for c in cols])


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median of the non-missing values: the middle one, or the mean of the two middle ones."""
    values = df.select(_as_double(col).alias("_v")).where(F.col("_v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    lo, hi = (n + 1) // 2, (n + 2) // 2
    at = values_at_ranks(values, "_v", [lo, hi])
    return (float(at[lo]) + float(at[hi])) / 2.0


class MedianImputer(Estimator, _FillParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill missing values with each column's exact training median."""

    def __init__(self, inputCols=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, df: DataFrame) -> FillValueModel:
        cols = self.getOrDefault("inputCols")
        values = []
        for c in cols:
            m = exact_median(df, c)
            if m is None:
                raise EmptyColumnError(f"no value to learn a median from in {c}")
            values.append(m)
        return FillValueModel(inputCols=cols, fillValues=values)


class MissingCategoryFiller(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """NULL categories become their own value ``'missing'``; other values are kept."""

    def __init__(self, inputCols=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING_CATEGORY))
                               for c in self.getOrDefault("inputCols")})


class _RateParams(HasInputCols, HasOutputCols, HasLabelCol):
    defaultRate = Param(Params._dummy(), "defaultRate", "rate for categories unseen in training",
                        typeConverter=TypeConverters.toFloat)


class _RateModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.rates.write.parquet(join_path(path, "rates"))


class _RateModelReader(DefaultParamsReader):
    def load(self, path: str) -> TargetRateModel:
        model = super().load(path)
        model.rates = self.sparkSession.read.parquet(join_path(path, "rates"))
        return model


class TargetRateModel(Model, _RateParams, MLReadable, MLWritable):
    """Replace each category by its training positive rate; unseen ones get the overall rate.

    The rates are a table (``column_name, category, rate``) that is joined,
    so a column may have any number of categories.  Spark broadcasts small tables.
    """

    def __init__(self, inputCols=None, outputCols=None, rates: DataFrame | None = None, defaultRate=None):
        super().__init__()
        self.rates = rates
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols, defaultRate=defaultRate).items() if v is not None})

    def write(self) -> _RateModelWriter:
        return _RateModelWriter(self)

    @classmethod
    def read(cls) -> _RateModelReader:
        return _RateModelReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        default = F.lit(float(self.getOrDefault("defaultRate")))
        # Inputs are kept aside, since an output may replace another column's input.
        inputs = self.getOrDefault("inputCols")
        df = df.withColumns({f"_in{i}": F.col(c).cast("string") for i, c in enumerate(inputs)})
        for i, (src, dst) in enumerate(zip(inputs, self.getOrDefault("outputCols"))):
            known = self.rates.where(F.col("column_name") == src).select(F.col("category").alias("_category"), F.col("rate").alias("_rate"))
            df = df.join(known, F.col(f"_in{i}") == F.col("_category"), "left").withColumn(
                dst, F.coalesce("_rate", default)).drop("_category", "_rate", f"_in{i}")
        return df


class TargetRateEncoder(Estimator, _RateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Unsmoothed target (positive-rate) encoding of categorical columns.

    One aggregate over the unpivoted categories learns every column's rates.
    They are written to the scratch folder and never gathered on the driver.
    NULL categories should be filled first (``MissingCategoryFiller``); a
    NULL is treated as unseen.
    """

    def __init__(self, inputCols=None, outputCols=None, labelCol="label"):
        super().__init__()
        self._set(labelCol=labelCol)
        if inputCols is not None:
            self._set(inputCols=inputCols)
            self._set(outputCols=outputCols or inputCols)

    def _fit(self, df: DataFrame) -> TargetRateModel:
        cols, spark = self.getOrDefault("inputCols"), df.sparkSession
        label = F.col(self.getOrDefault("labelCol")).cast("double")
        stacked = df.select(label.alias("_y"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in cols])).alias("_kv"))
        path = scratch_path(spark, "category-rates")
        (stacked.where(F.col("_kv.category").isNotNull()).groupBy("_kv.column_name", "_kv.category")
         .agg(F.avg("_y").alias("rate")).write.parquet(path))
        overall = df.agg(F.avg(label)).first()[0]
        return TargetRateModel(inputCols=cols, outputCols=self.getOrDefault("outputCols"),
                               rates=spark.read.parquet(path), defaultRate=float(overall or 0.0))


def category_rates(df: DataFrame, cols, label_col: str) -> DataFrame:
    """Rows, positives and rate per (column, category), from one pass over ``df``."""
    stacked = df.select(F.col(label_col).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in cols])).alias("_kv"))
    return (stacked.groupBy("_kv.column_name", "_kv.category")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_y") == 1).alias("positives"))
            .withColumn("rate", F.col("positives") / F.col("rows")))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, so upper-case catalog extracts feed the same pipeline."""
    return df.toDF(*[c.lower() for c in df.columns])
