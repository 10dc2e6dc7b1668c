"""Cleaning steps: top-code filter, presence indicator, imputer, cap, scaler.

The fitted steps are Spark ML ``Estimator``/``Model`` pairs whose statistics are
stored as params, so a fitted preparation is saved and loaded with the built-in
ML persistence and applied to new rows without refitting. Each fit is a single
global aggregate: partial aggregates per task, one small merge; no row reaches
the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agelens import functions as fn
from agelens import survey


class EmptyColumnError(ValueError):
    """A column to be fitted holds no value."""


# ---------------------------------------------------------------- stateless steps

def topcode_filter(df: DataFrame, age_col: str = survey.AGE, max_age: float = survey.MAX_AGE) -> DataFrame:
    """Keep rows with age below ``max_age``; top-coded and missing ages are dropped."""
    return df.filter(F.col(age_col) < F.lit(max_age))


def presence_indicator(labs=survey.LAB_COLUMNS) -> Column:
    """1 when any lab value is present, else 0."""
    return F.coalesce(*[F.col(c) for c in labs]).isNotNull().cast("long")


def drop_redundant(df: DataFrame, columns=survey.REDUNDANT_COLUMNS) -> DataFrame:
    """Drop the listed columns that exist; other tables pass unchanged."""
    return df.drop(*[c for c in columns if c in df.columns])


def sentinel_clean(df: DataFrame, columns=survey.ACTIVITY_COLUMNS) -> DataFrame:
    """NULL and non-response codes become 0.0 in the listed columns."""
    return df.withColumns({c: fn.sentinel_clean(F.col(c)) for c in columns if c in df.columns})


# ---------------------------------------------------------------- shared params

class _Cols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to fit", typeConverter=TypeConverters.toListString)
    relativeError = Param(Params._dummy(), "relativeError",
                          "0 for exact quantiles, otherwise the accuracy of an approximate sketch",
                          typeConverter=TypeConverters.toFloat)
    fitFilterCol = Param(Params._dummy(), "fitFilterCol",
                         "optional column; only rows where it equals fitFilterValue are used to fit",
                         typeConverter=TypeConverters.toString)
    fitFilterValue = Param(Params._dummy(), "fitFilterValue", "value of fitFilterCol to fit on",
                           typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(relativeError=0.0, fitFilterCol="", fitFilterValue="train")

    def _fit_rows(self, df: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.fitFilterCol)
        if col:
            return df.filter(F.col(col) == F.lit(self.getOrDefault(self.fitFilterValue)))
        return df


def _quantile(c: str, q: float, relative_error: float) -> Column:
    if relative_error and relative_error > 0:
        accuracy = max(1, int(round(1.0 / relative_error)))
        return F.percentile_approx(F.col(c), q, accuracy)
    return F.percentile(F.col(c), F.lit(q))


def _check_present(columns, values):
    empty = [c for c, v in zip(columns, values) if v is None]
    if empty:
        raise EmptyColumnError(f"no non-null value to fit in column(s): {', '.join(empty)}")


# ---------------------------------------------------------------- median imputer

class MedianImputer(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULLs with each column's interpolated median (exact by default)."""

    @keyword_only
    def __init__(self, *, inputCols=None, relativeError=0.0, fitFilterCol="", fitFilterValue="train"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cols = self.getOrDefault(self.inputCols)
        rel = self.getOrDefault(self.relativeError)
        row = self._fit_rows(df).agg(*[_quantile(c, 0.5, rel).alias(c) for c in cols]).first()
        values = [row[c] for c in cols]
        _check_present(cols, values)
        return MedianImputerModel(inputCols=cols, medians=[float(v) for v in values])


class MedianImputerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = Param(Params._dummy(), "inputCols", "columns", typeConverter=TypeConverters.toListString)
    medians = Param(Params._dummy(), "medians", "fitted medians", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, medians=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> dict[str, float]:
        return dict(zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.medians)))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(m))
                               for c, m in self.statistics().items() if c in df.columns})


# ---------------------------------------------------------------- percentile cap

class PercentileCapper(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Cap columns from above at their interpolated ``quantile``; NULL stays NULL."""

    quantile = Param(Params._dummy(), "quantile", "upper quantile", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, quantile=survey.CAP_QUANTILE, relativeError=0.0,
                 fitFilterCol="", fitFilterValue="train"):
        super().__init__()
        self._setDefault(quantile=survey.CAP_QUANTILE)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PercentileCapperModel":
        cols = self.getOrDefault(self.inputCols)
        q = self.getOrDefault(self.quantile)
        rel = self.getOrDefault(self.relativeError)
        row = self._fit_rows(df).agg(*[_quantile(c, q, rel).alias(c) for c in cols]).first()
        values = [row[c] for c in cols]
        _check_present(cols, values)
        return PercentileCapperModel(inputCols=cols, caps=[float(v) for v in values])


class PercentileCapperModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = Param(Params._dummy(), "inputCols", "columns", typeConverter=TypeConverters.toListString)
    caps = Param(Params._dummy(), "caps", "fitted caps", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, caps=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> dict[str, float]:
        return dict(zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.caps)))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.when(F.col(c) > F.lit(cap), F.lit(cap)).otherwise(F.col(c))
                               for c, cap in self.statistics().items()})


# ---------------------------------------------------------------- standard scaler

class PopulationScaler(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and divide by the population standard deviation, overwriting columns.

    A zero deviation uses divisor 1. ``fitFilterCol`` restricts the fit to one
    split (for example the train rows) while every row is transformed.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, fitFilterCol="", fitFilterValue="train"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getOrDefault(self.inputCols)
        aggs = []
        for c in cols:
            aggs += [F.avg(fn.col(c)).alias(f"m_{c}"), F.stddev_pop(fn.col(c)).alias(f"s_{c}")]
        row = self._fit_rows(df).agg(*aggs).first()
        means = [row[f"m_{c}"] for c in cols]
        _check_present(cols, means)
        stds = [float(row[f"s_{c}"]) for c in cols]
        return PopulationScalerModel(inputCols=cols, means=[float(m) for m in means], stds=stds)


class PopulationScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = Param(Params._dummy(), "inputCols", "columns", typeConverter=TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.means),
                        self.getOrDefault(self.stds)))

    def scaled(self, c: str, source: Column | None = None) -> Column:
        """The scaled expression of column ``c`` (or of ``source`` with c's statistics)."""
        for name, mean, std in self.statistics():
            if name == c:
                src = fn.col(c) if source is None else source
                return (src - F.lit(mean)) / F.lit(std if std != 0.0 else 1.0)
        raise KeyError(c)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.scaled(c) for c, _, _ in self.statistics()})


# ---------------------------------------------------------------- scores within groups

class GroupScaler(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Scores of columns against the mean and population deviation of the row's own group.

    The fit is one aggregate per group; groups must be few, as their statistics
    are kept in the model's parameters.
    """

    groupCol = Param(Params._dummy(), "groupCol", "column of group labels", typeConverter=TypeConverters.toString)
    outputCols = Param(Params._dummy(), "outputCols", "columns of scores", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, groupCol=None, inputCols=None, outputCols=None, fitFilterCol="", fitFilterValue="train"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "GroupScalerModel":
        cols, group = self.getOrDefault(self.inputCols), self.getOrDefault(self.groupCol)
        aggs = [a for i, c in enumerate(cols) for a in (F.avg(fn.col(c)).alias(f"m{i}"), F.stddev_pop(fn.col(c)).alias(f"s{i}"))]
        rows = self._fit_rows(df).filter(F.col(group).isNotNull()).groupBy(F.col(group).cast("string").alias("g")).agg(*aggs)
        found = [r for r in rows.orderBy("g").collect() if all(r[f"m{i}"] is not None for i in range(len(cols)))]
        return GroupScalerModel(groupCol=group, inputCols=cols, outputCols=self.getOrDefault(self.outputCols), groups=[r["g"] for r in found],
                                means=[float(r[f"m{i}"]) for r in found for i in range(len(cols))],
                                stds=[float(r[f"s{i}"]) for r in found for i in range(len(cols))])


class GroupScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    groupCol = Param(Params._dummy(), "groupCol", "column of group labels", typeConverter=TypeConverters.toString)
    inputCols = Param(Params._dummy(), "inputCols", "columns", typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "columns of scores", typeConverter=TypeConverters.toListString)
    groups = Param(Params._dummy(), "groups", "labels with statistics", typeConverter=TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "fitted means, group by group", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviations, group by group", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, groupCol=None, inputCols=None, outputCols=None, groups=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        """Adds the scores. A group without statistics, and a NULL label, score NULL; a deviation of 0 divides by 1."""
        cols, group = self.getOrDefault(self.inputCols), F.col(self.getOrDefault(self.groupCol))
        scores = {}
        for i, (c, out) in enumerate(zip(cols, self.getOrDefault(self.outputCols), strict=True)):
            score = F.lit(None).cast("double")
            for k, label in enumerate(self.getOrDefault(self.groups)):
                mean, std = (self.getOrDefault(p)[k * len(cols) + i] for p in (self.means, self.stds))
                score = F.when(group == label, (fn.col(c) - mean) / (std or 1.0)).otherwise(score)
            scores[out] = score
        return df.withColumns(scores)


# ---------------------------------------------------------------- audit

def cleaning_audit(cohort: DataFrame, imputer: MedianImputerModel, capper: PercentileCapperModel,
                   age_col: str = survey.AGE, max_age: float = survey.MAX_AGE,
                   labs=survey.LAB_COLUMNS, impute_cols=survey.IMPUTE_COLUMNS,
                   cap_col: str = survey.CAP_COLUMN) -> DataFrame:
    """What each cleaning step did, as ``(step, metric, value)`` rows, in one pass."""
    kept = F.col(age_col) < F.lit(max_age)
    medians = imputer.statistics()
    cap = capper.statistics()[cap_col]
    missing = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in impute_cols])
    missing_after = reduce(lambda a, b: a + b, [
        F.coalesce(F.col(c), F.lit(medians.get(c))).isNull().cast("long") for c in impute_cols])
    filled_cap = F.coalesce(F.col(cap_col), F.lit(medians.get(cap_col)))
    totals = cohort.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~F.coalesce(kept, F.lit(False))).alias("rows_dropped"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & (presence_indicator(labs) == 1)).alias("indicator_count"),
        F.sum(F.when(kept, missing)).alias("missing_before"),
        F.sum(F.when(kept, missing_after)).alias("missing_after"),
        F.count_if(kept & (filled_cap > F.lit(cap))).alias("capped_rows"),
    )
    share = lambda num, den: F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")),
                                        F.lit(0.0))
    rows = [
        ("topcode", "rows_before", F.col("rows_before")),
        ("topcode", "rows_dropped", F.col("rows_dropped")),
        ("topcode", "share_dropped", share("rows_dropped", "rows_before")),
        ("presence", "indicator_count", F.col("indicator_count")),
        ("presence", "indicator_share", share("indicator_count", "kept")),
        ("impute", "missing_cells_before", F.coalesce(F.col("missing_before"), F.lit(0))),
        ("impute", "missing_cells_after", F.coalesce(F.col("missing_after"), F.lit(0))),
        ("cap", "cap_value", F.lit(cap)),
        ("cap", "capped_rows", F.col("capped_rows")),
    ]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("step"), F.lit(m).alias("metric"), v.cast("double").alias("value"))
        for s, m, v in rows])).alias("r")).select("r.*")

