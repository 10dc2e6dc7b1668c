"""Feature preparation: from the joined cohort to model-ready rows.

Order of steps (it changes the values): keep ages below 80; presence indicator;
median imputation; sedentary cap at p95; logs; drop hematocrit; waist-to-height
ratio; weekly activity and its level; smoking status; sex label; stratified
train/test split; encodings; scaling fitted on train rows only.

The fitted steps form a ``pyspark.ml.PipelineModel`` that holds every statistic
and is saved and loaded with Spark ML persistence.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agelens import functions as fn
from agelens import survey
from agelens.operators.cleaning import (MedianImputer, MedianImputerModel, PercentileCapper,
                                        PercentileCapperModel, PopulationScaler, PopulationScalerModel,
                                        presence_indicator, topcode_filter)
from agelens.operators.split import stratified_split


class PresenceIndicator(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``was_fasting_sample``: 1 when any lab value is present (before imputing)."""

    labCols = Param(Params._dummy(), "labCols", "lab columns", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, labCols=None):
        super().__init__()
        self._setDefault(labCols=list(survey.LAB_COLUMNS))
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        labs = [c for c in self.getOrDefault(self.labCols) if c in df.columns]
        if not labs:
            return df
        return df.withColumn("was_fasting_sample", presence_indicator(labs))


class SurveyDerivations(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Logs, redundant-column drop, ratios, activity, labels and encodings in one projection."""

    @keyword_only
    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = set(df.columns)
        derived = {f"log_{c}": fn.log1p_clipped(F.col(c)) for c in survey.LOG_COLUMNS if c in cols}
        df = df.withColumns(derived).drop(*[c for c in survey.REDUNDANT_COLUMNS if c in cols])
        adds = {}
        if {"BMXWAIST", "BMXHT"} <= cols:
            adds["WHtR"] = fn.waist_height_ratio(F.col("BMXWAIST"), F.col("BMXHT"))
        if set(survey.MODERATE + survey.VIGOROUS) <= cols:
            adds["total_pa_min_wk"] = fn.total_activity()
        if {"SMQ020", "SMQ040"} <= cols:
            adds["smoking_status"] = fn.smoking_status(F.col("SMQ020"), F.col("SMQ040"))
        if survey.SEX in cols:
            adds["sex_label"] = fn.sex_label(F.col(survey.SEX))
        df = df.withColumns(adds)
        if "total_pa_min_wk" in df.columns:
            df = df.withColumn("pa_level", fn.activity_level(F.col("total_pa_min_wk")))
        enc = {}
        if "sex_label" in df.columns:
            enc["sex_encoded"] = fn.binary_encode(F.col("sex_label"), "Male")
        if "pa_level" in df.columns:
            enc["pa_level_encoded"] = fn.ordinal_encode(F.col("pa_level"), survey.PA_LEVELS)
        if "smoking_status" in df.columns:
            enc[f"smoking_{survey.FORMER}"] = fn.one_hot(F.col("smoking_status"), survey.FORMER)
            enc[f"smoking_{survey.CURRENT}"] = fn.one_hot(F.col("smoking_status"), survey.CURRENT)
        return df.withColumns(enc)


def preparation(split_col: str = "split", relative_error: float = 0.0) -> Pipeline:
    """The unfitted preparation pipeline; the scaler fits on ``split_col = 'train'``."""
    return Pipeline(stages=[
        PresenceIndicator(),
        MedianImputer(inputCols=list(survey.IMPUTE_COLUMNS), relativeError=relative_error),
        PercentileCapper(inputCols=[survey.CAP_COLUMN], quantile=survey.CAP_QUANTILE,
                         relativeError=relative_error),
        SurveyDerivations(),
        PopulationScaler(inputCols=list(survey.SCALED_COLUMNS), fitFilterCol=split_col,
                         fitFilterValue="train"),
    ])


def split_cohort(cohort: DataFrame, test_size: float = 0.20, seed: int = 42) -> DataFrame:
    """Adult rows (age below 80) labelled train/test, stratified by age bracket."""
    kept = topcode_filter(cohort)
    return stratified_split(kept, fn.age_bracket(F.col(survey.AGE)), survey.KEY,
                            test_size=test_size, seed=seed)


def fit_preparation(split_rows: DataFrame, relative_error: float = 0.0) -> PipelineModel:
    return preparation(relative_error=relative_error).fit(split_rows)


def stage(model: PipelineModel, kind):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    raise KeyError(kind.__name__)


def fitted_statistics(model: PipelineModel) -> list[tuple[str, str, float]]:
    """Every fitted statistic as (stat, column, value)."""
    rows = [("median", c, v) for c, v in stage(model, MedianImputerModel).statistics().items()]
    rows += [("cap", c, v) for c, v in stage(model, PercentileCapperModel).statistics().items()]
    for c, m, s in stage(model, PopulationScalerModel).statistics():
        rows += [("mean", c, m), ("std", c, s)]
    return rows


def check_features(df: DataFrame, features=survey.MODEL_FEATURES, target: str = survey.AGE) -> None:
    missing = [c for c in [*features, target] if c not in df.columns]
    if missing:
        raise KeyError(f"missing model feature or target column(s): {', '.join(missing)}")


def feature_matrix(df: DataFrame, features=survey.MODEL_FEATURES, target: str = survey.AGE) -> DataFrame:
    """Key, split, the ordered features as ARRAY<DOUBLE> and the target as label."""
    check_features(df, features, target)
    return df.select(survey.KEY, "split",
                     F.array(*[fn.col(c).cast("double") for c in features]).alias("features"),
                     F.col(target).cast("double").alias("label"))
