"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

Every job reads the survey tables or the profile submissions of ``base_dir``
and builds its result with the operators of this package. Jobs that need the
joined cohort, the model-ready rows or the trained models share them through
the folder's ``Workspace``, which builds each artifact once and keeps it under
the session's checkpoint folder for later jobs and processes.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agelens import functions as fn
from agelens import store, survey
from agelens.operators import cleaning, estimates, reference, stats
from agelens.operators import cohort as cohort_ops
from agelens.operators import models as model_ops
from agelens.operators import profiles as prof
from agelens.operators.explain import long_attributions, sign_thresholds
from agelens.operators import split as split_ops
from agelens.plans import features
from agelens.plans.workspace import FITS_AT_ONCE, workspace
from agelens.session import configure, cut_lineage, new_dir
from agelens.sources import survey as sources

LOG_COLUMNS = [f"log_{c}" for c in survey.LOG_COLUMNS]
DEPENDENCE_FEATURES = ["log_LBXGH", "WHtR", "LBXMCVSI", "log_LBXSCR"]
SUMMARY_FEATURES = 15
WATERFALL_TOP = 9


# ---------------------------------------------------------------- helpers

def _table(spark: SparkSession, base_dir: str, name: str, where: F.Column | None = None) -> DataFrame:
    configure(spark)
    return sources.read_table(spark, sources.table_path(base_dir, name), name, where)


def _adults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demographics below the top-coded age; the bound reaches the Parquet scan."""
    below = F.col(survey.AGE) < F.lit(survey.MAX_AGE)
    return cleaning.topcode_filter(_table(spark, base_dir, "demographics", where=below))


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(sources.table_path(base_dir, "profile_submissions"))


def _cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return workspace(spark, base_dir).stored_cohort()


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _activity_level() -> F.Column:
    return fn.activity_level(fn.total_activity())


def _stack(rows: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- ingest and cohort

def survey_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed copies of the eight survey tables and a load report per table."""
    configure(spark)
    return sources.ingest_survey(spark, base_dir, new_dir(spark, "survey"))


def cohort_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined participant cohort, stored, with its join checks written beside it."""
    ws = workspace(spark, base_dir)
    cohort = ws.stored_cohort()
    cohort_ops.write_join_checks(ws.tables(), cohort, new_dir(spark, "cohort_checks"))
    return cohort


def cohort_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight-table inner join on the participant key as a plan (nothing stored)."""
    return cohort_ops.merge_tables(workspace(spark, base_dir).tables())


def merge_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_ops.merge_funnel(workspace(spark, base_dir).tables())


def key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_ops.key_uniqueness(workspace(spark, base_dir).tables())


def row_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_ops.row_retention(workspace(spark, base_dir).tables())


def overall_missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_ops.overall_missingness(_cohort(spark, base_dir))


def high_missing_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_ops.high_missing_columns(_cohort(spark, base_dir))


# ---------------------------------------------------------------- cleaning

def topcode_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return _adults(spark, base_dir).select(survey.KEY, survey.AGE)


def presence_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cohort(spark, base_dir).select(
        survey.KEY, cleaning.presence_indicator().alias("was_fasting_sample"))


MEDIAN_IMPUTE_COLUMNS = ["LBXSGL", "LBXSTR", "LBXSCR", "LBXSUA", "LBXSCA", "LBXSATSI", "LBXSGTSI"]


def median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Biochemistry with NULLs filled by exact column medians; the fitted model is saved."""
    bio = _table(spark, base_dir, "biochemistry").select(survey.KEY, *MEDIAN_IMPUTE_COLUMNS)
    model = cleaning.MedianImputer(inputCols=MEDIAN_IMPUTE_COLUMNS).fit(bio)
    model.write().overwrite().save(new_dir(spark, "median_imputer"))
    return model.transform(bio)


def percentile_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """PAD680 capped from above at its interpolated 95th percentile; the cap is saved."""
    pa = _table(spark, base_dir, "physical_activity")
    model = cleaning.PercentileCapper(inputCols=[survey.CAP_COLUMN]).fit(pa)
    model.write().overwrite().save(new_dir(spark, "percentile_cap"))
    cap = model.statistics()[survey.CAP_COLUMN]
    return model.transform(pa).select(survey.KEY, survey.CAP_COLUMN, F.lit(cap).alias("cap"))


def drop_redundant(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.drop_redundant(_table(spark, base_dir, "blood_count"))


def sentinel_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    pa = _table(spark, base_dir, "physical_activity")
    return cleaning.sentinel_clean(pa).select(survey.KEY, *survey.ACTIVITY_COLUMNS)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = workspace(spark, base_dir)
    return cleaning.cleaning_audit(ws.stored_cohort(), ws.imputer(), ws.capper())


# ---------------------------------------------------------------- derived columns

def log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    cohort = _cohort(spark, base_dir)
    return cohort.select(survey.KEY, *[fn.log1p_clipped(F.col(c)).alias(f"log_{c}") for c in survey.LOG_COLUMNS])


def waist_height_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    body = _table(spark, base_dir, "body_measures")
    return body.select(survey.KEY, fn.waist_height_ratio(F.col("BMXWAIST"), F.col("BMXHT")).alias("WHtR"))


def body_mass_index(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = prof.latest_versions(_profiles(spark, base_dir))
    return latest.select("profile_id", fn.body_mass_index(F.col("weight"), F.col("height")).alias("bmi"),
                         prof.whtr().alias("whtr"))


def weekly_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    pa = _table(spark, base_dir, "physical_activity")
    return pa.select(survey.KEY,
                     fn.weekly_minutes(*[F.col(c) for c in survey.MODERATE]).alias("moderate_min_wk"),
                     fn.weekly_minutes(*[F.col(c) for c in survey.VIGOROUS]).alias("vigorous_min_wk"))


def total_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    pa = _table(spark, base_dir, "physical_activity")
    return pa.select(survey.KEY, fn.total_activity().alias("total_pa_min_wk"))


def activity_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_activity(spark, base_dir).withColumn("pa_level", fn.activity_level(F.col("total_pa_min_wk")))


def smoking_status(spark: SparkSession, base_dir: str) -> DataFrame:
    smk = _table(spark, base_dir, "smoking")
    return smk.select(survey.KEY, fn.smoking_status(F.col("SMQ020"), F.col("SMQ040")).alias("smoking_status"))


def smoking_status_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    smk = _table(spark, base_dir, "smoking")
    return smk.select(survey.KEY,
                      fn.smoking_status_strict(F.col("SMQ020"), F.col("SMQ040")).alias("smoking_status_strict"))


def code_to_label(spark: SparkSession, base_dir: str) -> DataFrame:
    demo = _table(spark, base_dir, "demographics")
    return demo.select(survey.KEY, fn.sex_label(F.col(survey.SEX)).alias("sex_label"))


def age_bracket(spark: SparkSession, base_dir: str) -> DataFrame:
    demo = _table(spark, base_dir, "demographics")
    age = F.col(survey.AGE)
    return demo.select(survey.KEY, fn.age_bracket(age).alias("age_bracket"), fn.age_ordinal(age).alias("age_ordinal"))


def binary_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    demo = _table(spark, base_dir, "demographics")
    return demo.select(survey.KEY, fn.binary_encode(fn.sex_label(F.col(survey.SEX)), "Male").alias("sex_encoded"))


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    pa = _table(spark, base_dir, "physical_activity")
    return pa.select(survey.KEY, fn.ordinal_encode(_activity_level(), survey.PA_LEVELS).alias("pa_level_encoded"))


SCALE_COLUMNS = ["LBXWBCSI", "LBXRBCSI", "LBXHGB", "LBXMCVSI", "LBXPLTSI"]


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoking status as one 0/1 column per label, Never Smoker the baseline.

    Columns follow label order, as named ``smoking_<label>``, and are the same
    for all data: a label that does not occur gives a column of zeros.
    """
    smk = _table(spark, base_dir, "smoking")
    status = smk.select(survey.KEY, fn.smoking_status(F.col("SMQ020"), F.col("SMQ040")).alias("smoking_status"))
    levels = sorted(label for label in survey.SMOKING_LEVELS if label != survey.NEVER)
    return status.select(survey.KEY, "smoking_status",
                         *[fn.one_hot(F.col("smoking_status"), label).alias(f"smoking_{label}") for label in levels])


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blood counts as z-scores (population deviation); the fitted scaler is saved."""
    blood = _table(spark, base_dir, "blood_count").select(survey.KEY, *SCALE_COLUMNS)
    model = cleaning.PopulationScaler(inputCols=SCALE_COLUMNS).fit(blood)
    model.write().overwrite().save(new_dir(spark, "standard_scale"))
    return model.transform(blood)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    demo = _adults(spark, base_dir)
    bracket = fn.age_bracket(F.col(survey.AGE))
    split = split_ops.stratified_split(demo, bracket, survey.KEY, test_size=0.20, seed=42)
    return split.select(survey.KEY, bracket.alias("age_bracket"), "split")


def feature_pipeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved preparation loaded and applied to the split adult cohort.

    Cleaning, derivations, encodings and train-fitted scaling run as one Spark ML
    ``PipelineModel``; the result holds train and test rows with a ``split`` column.
    """
    ws = workspace(spark, base_dir)
    return ws.preparation().transform(ws.split_rows())


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_matrix(workspace(spark, base_dir).model_ready())


# ---------------------------------------------------------------- profiles of the cohort

SUMMARY_COLUMNS = ["LBXSGL", "LBXSTR", "LBXSCR", "LBXSUA", "LBXSCA", "LBXSATSI", "LBXSGTSI", "LBXSTP", "LBXSNASI"]


def biomarker_report(spark: SparkSession, base_dir: str) -> DataFrame:
    report = stats.biomarker_report(_cohort(spark, base_dir), [survey.AGE, *survey.IMPUTE_COLUMNS])
    return _write_read(report, new_dir(spark, "biomarker_report"))


def summary_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.summary_table(_table(spark, base_dir, "biochemistry"), SUMMARY_COLUMNS)


def skew_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = {
        "biochemistry": ["LBXSGL", "LBXSTR", "LBXSCR", "LBXSUA", "LBXSCA", "LBXSATSI", "LBXSGTSI"],
        "glycohemoglobin": ["LBXGH"],
        "body_measures": ["BMXBMI", "BMXWT", "BMXHT", "BMXWAIST"],
        "physical_activity": ["PAD680"],
    }
    tables = {t: _table(spark, base_dir, t) for t in columns}
    return stats.skew_screen(tables, columns)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    demo = _table(spark, base_dir, "demographics")
    return stats.histogram(demo, survey.AGE, survey.SEX, [1.0, 2.0], bins=40)


def density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    demo = _table(spark, base_dir, "demographics")
    return stats.density_curve(demo, survey.AGE, survey.SEX, [1.0, 2.0], points=200, bins=40)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.correlation_matrix(_cohort(spark, base_dir), [survey.AGE, *survey.MEASUREMENTS])


def target_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    cohort = _cohort(spark, base_dir).withColumns(
        {f"log_{c}": fn.log1p_clipped(F.col(c)) for c in survey.LOG_COLUMNS})
    return stats.target_correlations(cohort, survey.AGE, [*survey.MEASUREMENTS, *LOG_COLUMNS])


def collinear_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.collinear_pairs(_cohort(spark, base_dir), survey.MEASUREMENTS, threshold=0.70)


def _subgroup_dims() -> dict:
    return {
        "smoking_status": fn.smoking_status_strict(F.col("SMQ020"), F.col("SMQ040")),
        "sex_label": fn.sex_label(F.col(survey.SEX)),
        "pa_level": _activity_level(),
    }


def subgroup_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.subgroup_summary(_cohort(spark, base_dir), _subgroup_dims())


def subgroup_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = _subgroup_dims()
    groupings = [
        ("smoking_status", dims["smoking_status"], survey.SMOKING_LEVELS, ["LBXWBCSI", "LBXGH", "LBXSGL", "BMXBMI"]),
        ("sex_label", dims["sex_label"], ["Female", "Male"],
         ["LBXHGB", "LBXSCR", "BMXHT", "BMXWAIST", "LBXSGL", "LBXPLTSI"]),
        ("pa_level", dims["pa_level"], survey.PA_LEVELS,
         ["BMXWAIST", "BMXBMI", "LBXGH", "LBXSGL", "LBXWBCSI", "LBXSCR"]),
    ]
    return stats.box_stats(_cohort(spark, base_dir), groupings)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = {
        "pa_level": _activity_level(),
        "smoking_status": fn.smoking_status(F.col("SMQ020"), F.col("SMQ040")),
        "sex_label": fn.sex_label(F.col(survey.SEX)),
        "PAD790U": F.col("PAD790U"),
        "PAD810U": F.col("PAD810U"),
    }
    return stats.category_counts(_cohort(spark, base_dir), dims)


def approx_biomarker_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_quantiles(_cohort(spark, base_dir), survey.MEASUREMENTS, accuracy=10000)


def approx_clinic_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clinic: exact count and approximate quartiles of submitted ages.

    ``percentile_approx`` merges per-task sketches, so one very large clinic is
    summarised by many tasks in parallel instead of by one task holding its rows.
    """
    latest = prof.latest_versions(_profiles(spark, base_dir)).filter(F.col("age").isNotNull())
    agg = latest.groupBy("clinic_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("age", [0.25, 0.5, 0.75], 1000).alias("qs"))
    return agg.select("clinic_id", "n", F.col("qs")[0].cast("int").alias("q1"),
                      F.col("qs")[1].cast("int").alias("median"), F.col("qs")[2].cast("int").alias("q3"))


# ---------------------------------------------------------------- population estimates

def population_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey-weighted mean of every measurement per sex and age bracket, with design-based standard errors."""
    cells = {"sex_label": fn.sex_label(F.col(survey.SEX)), "age_bracket": fn.age_bracket(F.col(survey.AGE))}
    return estimates.weighted_means(_cohort(spark, base_dir), cells, survey.MEASUREMENTS, survey.WEIGHT, survey.STRATUM, survey.UNIT)


def age_standardized_biomarkers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Biomarker means per smoking status, sex and activity level, as if every group had the cohort's age mix."""
    return estimates.standardized_means(_cohort(spark, base_dir), _subgroup_dims(), survey.MEASUREMENTS, fn.age_bracket(F.col(survey.AGE)))


# ---------------------------------------------------------------- preparation and models

def fitted_feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = features.fitted_statistics(workspace(spark, base_dir).preparation())
    return spark.createDataFrame(rows, "stat string, column string, value double")


def sex_adjusted_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hemoglobin and creatinine of the model-ready rows, scored against train rows of the same sex.

    The fitted step is kept, so later runs score new rows without fitting.
    """
    ws = workspace(spark, base_dir)
    scored = ws.sex_scaler().transform(ws.clinical_rows())
    return scored.select(survey.KEY, "split", "sex_label", "LBXHGB", "LBXSCR", "hemoglobin_z", "creatinine_z")


def split_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready rows written partitioned by split and read back."""
    ws = workspace(spark, base_dir)
    rows = ws.model_ready()
    return spark.read.parquet(store.keep(
        spark, ws.item("model_ready_by_split"), lambda path: rows.write.partitionBy("split").parquet(path)))


def age_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = workspace(spark, base_dir)
    board = ws.leaderboard()
    ws.best_model_path()
    return board


def _coefficients(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ws = workspace(spark, base_dir)
    metrics = model_ops.metrics(ws.predictions(name))
    metrics.write.mode("overwrite").parquet(new_dir(spark, f"{name}_test_metrics"))
    return spark.createDataFrame(model_ops.coefficients(ws.model(name)), "term string, coefficient double")


def ols_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return _coefficients(spark, base_dir, "ols")


def ridge_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return _coefficients(spark, base_dir, "ridge")


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return workspace(spark, base_dir).predictions("random_forest").select(survey.KEY, survey.AGE, "predicted_age")


def boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    return workspace(spark, base_dir).predictions("boosted_trees").select(survey.KEY, survey.AGE, "predicted_age")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = workspace(spark, base_dir)
    pred = ws.predictions("ols", ws.model_ready())
    return model_ops.metrics(pred, ["split"]).select("split", "mae", "rmse", "r2")


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    board = workspace(spark, base_dir).leaderboard()
    return board.select("model", F.round("mae", 2).alias("mae"), F.round("rmse", 2).alias("rmse"),
                        F.round("r2", 3).alias("r2"), F.col("rank").alias("position"))


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = workspace(spark, base_dir)
    ws.best_model_path()
    return ws.leaderboard().filter(F.col("selected")).select("model", "mae")


def cross_validated_metrics(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """k-fold age-stratified cross-validation of the four models on the train rows."""
    ws = workspace(spark, base_dir)
    train = ws.train_rows()
    folded = split_ops.stratified_folds(train, fn.age_bracket(F.col(survey.AGE)), survey.KEY, k=k, seed=42)
    folded = _write_read(folded, new_dir(spark, "cv_folds"))

    def score(task):
        name, folds = task
        fit_rows = [model_ops.training_input(folded.filter(F.col("fold") != fold)) for fold in folds]
        try:
            fitted = model_ops.fit_each(name, fit_rows, **ws.model_settings.get(name, {}))
        finally:
            for rows in fit_rows:
                rows.unpersist()
        found = [model_ops.metrics(model_ops.predict(model, folded.filter(F.col("fold") == fold))).first()
                 for model, fold in zip(fitted, folds, strict=True)]
        return [(name, fold, m["mae"], m["r2"]) for fold, m in zip(folds, found, strict=True)]

    # Boosting waits for hundreds of short jobs, which all folds share. The other fits
    # are independent; running a few at once keeps the executors busy in between.
    tasks = [("boosted_trees", range(k))] + [
        (name, [fold]) for name in reversed(survey.MODEL_ORDER) if name != "boosted_trees" for fold in range(k)]
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        parts = [row for rows in pool.map(score, tasks) for row in rows]
    scores = spark.createDataFrame(parts, "model string, fold int, mae double, r2 double")
    return scores.groupBy("model").agg(F.avg("mae").alias("mean_mae"), F.stddev_samp("mae").alias("std_mae"),
                                       F.avg("r2").alias("mean_r2"))


# ---------------------------------------------------------------- age gap

def _test_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return workspace(spark, base_dir).test_gaps()


def age_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_gaps(spark, base_dir).select(survey.KEY, survey.AGE, "predicted_age", "bio_age_gap")


def cohort_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = workspace(spark, base_dir)
    pred = model_ops.predict(ws.best_model(), ws.model_ready())
    out = pred.select(survey.KEY, "split", survey.AGE, "predicted_age",
                      (F.col("predicted_age") - F.col(survey.AGE)).alias("bio_age_gap"))
    out = out.withColumn("gap_category", fn.gap_category(F.col("bio_age_gap")))
    return _write_read(out, new_dir(spark, "scored_cohort"))


def gap_by_subgroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interpolated quartiles of the test-row age gap per smoking status and activity level.

    Gaps are continuous, so quartiles come from distributed exact ranks rather
    than from an aggregate that holds every distinct gap of a level in one task.
    """
    gaps = _test_gaps(spark, base_dir)
    dims = {"smoking_status": F.col("smoking_status"), "pa_level": F.col("pa_level")}
    entries = [F.struct(F.lit(d).alias("dimension"), c.cast("string").alias("level")) for d, c in dims.items()]
    rows = gaps.select(F.col("bio_age_gap"), F.explode(F.array(*entries)).alias("d")).select(
        "d.dimension", "d.level", "bio_age_gap").filter(F.col("level").isNotNull())
    counts = rows.groupBy("dimension", "level").agg(F.count(F.lit(1)).cast("long").alias("n"))
    qs = stats.exact_quantiles(rows, ["dimension", "level"], "bio_age_gap", [0.25, 0.5, 0.75])
    wide = qs.groupBy("dimension", "level").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median_gap"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"))
    return counts.join(wide, ["dimension", "level"], "left").select(
        "dimension", "level", "n", "q1", "median_gap", "q3")


def gap_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of the test-row age gap per smoking status and per activity level."""
    gaps = _test_gaps(spark, base_dir)
    dims = {"smoking_status": F.col("smoking_status"), "pa_level": F.col("pa_level")}
    entries = [F.struct(F.lit(d).alias("dimension"), c.cast("string").alias("level")) for d, c in dims.items()]
    rows = gaps.select(F.col("bio_age_gap"), F.explode(F.array(*entries)).alias("d")).select(
        "d.dimension", "d.level", "bio_age_gap").filter(F.col("level").isNotNull())
    return stats.continuous_box_stats(rows, ["dimension", "level"], "bio_age_gap")


def age_adjusted_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The test-row age gap less the part that a straight line on age explains.

    The median adjusted gap per smoking status and activity level is written beside it.
    """
    gaps = _test_gaps(spark, base_dir)
    rows = gaps.select(survey.KEY, survey.AGE, "smoking_status", "pa_level", "bio_age_gap",
                       stats.residual(gaps, survey.AGE, "bio_age_gap").alias("adjusted_gap"))
    levels = rows.select("adjusted_gap", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("level")) for d in ("smoking_status", "pa_level")])).alias("d"))
    medians = stats.exact_quantiles(levels.select("d.*", "adjusted_gap").filter(F.col("level").isNotNull()),
                                    ["dimension", "level"], "adjusted_gap", [0.5])
    medians.select("dimension", "level", "n", F.col("value").alias("median_adjusted_gap")).write.parquet(
        new_dir(spark, "adjusted_gap_medians"))
    return rows


def partial_record_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adults whom the eight-table join leaves out, scored with the kept preparation and model."""
    ws = workspace(spark, base_dir)
    adult = F.col(survey.AGE).between(survey.MIN_AGE, survey.MAX_AGE) & (F.col(survey.AGE) < survey.MAX_AGE)
    tables = ws.tables()
    rows = cohort_ops.attach_partial(tables | {"demographics": tables["demographics"].filter(adult)})
    pred = model_ops.predict(ws.best_model(), ws.preparation().transform(rows))
    gap = F.col("predicted_age") - F.col(survey.AGE)
    return _write_read(pred.select(survey.KEY, survey.AGE, "missing_tables", "predicted_age", gap.alias("bio_age_gap"),
                                   fn.gap_category(gap).alias("gap_category")), new_dir(spark, "partial_records"))


def gap_category(spark: SparkSession, base_dir: str) -> DataFrame:
    gaps = _test_gaps(spark, base_dir)
    return gaps.select(survey.KEY, "bio_age_gap", fn.gap_category(F.col("bio_age_gap")).alias("gap_category"),
                       fn.signed_one_decimal(F.col("bio_age_gap")).alias("gap_text"))


def extreme_agers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with the greatest and the least gap; ties to the lowest SEQN.

    Each side is a single global ``max``/``min`` over a struct, so no sort and
    no single-partition window is needed.
    """
    gaps = _test_gaps(spark, base_dir).select(survey.KEY, survey.AGE, "predicted_age", "bio_age_gap")
    hi = F.max(F.struct(F.col("bio_age_gap"), (-F.col(survey.KEY)).alias("k"), F.col(survey.AGE),
                        F.col("predicted_age"), F.col(survey.KEY).alias("s")))
    lo = F.min(F.struct(F.col("bio_age_gap"), F.col(survey.KEY).alias("k"), F.col(survey.AGE),
                        F.col("predicted_age"), F.col(survey.KEY).alias("s")))
    both = gaps.filter(F.col("bio_age_gap").isNotNull()).agg(hi.alias("o"), lo.alias("y"))
    return both.select(F.explode(F.array(
        F.struct(F.lit("oldest").alias("which"), F.col("o.s").alias(survey.KEY), F.col(f"o.{survey.AGE}").alias(survey.AGE),
                 F.col("o.predicted_age").alias("predicted_age"), F.col("o.bio_age_gap").alias("bio_age_gap")),
        F.struct(F.lit("youngest").alias("which"), F.col("y.s").alias(survey.KEY), F.col(f"y.{survey.AGE}").alias(survey.AGE),
                 F.col("y.predicted_age").alias("predicted_age"), F.col("y.bio_age_gap").alias("bio_age_gap")),
    )).alias("r")).select("r.*").filter(F.col(survey.KEY).isNotNull())


# ---------------------------------------------------------------- attributions

def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    attr = workspace(spark, base_dir).test_attributions()
    return attr.select(survey.KEY, "base_value", "shap", "predicted_age")


def _long_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = workspace(spark, base_dir)
    return long_attributions(ws.test_attributions(), survey.MODEL_FEATURES)


def _importance(long: DataFrame) -> DataFrame:
    agg = long.groupBy("pos", "feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    # One row per model feature (27): a fixed-size table ranked in one partition.
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("pos").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def global_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _importance(_long_attributions(spark, base_dir)).select("feature", "mean_abs_shap", "rank")


def test_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form attributions of every test row with each feature's importance rank.

    The importance ranking (one row per model feature) is aggregated once,
    stored beside the attributions and broadcast back to them.
    """
    long = _long_attributions(spark, base_dir)
    path = new_dir(spark, "test_attributions")
    importance = _write_read(_importance(long).select("pos", "feature", "mean_abs_shap", "rank"),
                             f"{path}/importance")
    ranks = importance.select("pos", F.col("rank").alias("importance_rank"))
    out = long.join(F.broadcast(ranks), "pos").select(
        survey.KEY, "feature", "value", "shap", "base_value", "predicted_age", "importance_rank")
    return _write_read(out, f"{path}/attributions")


def shap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top features' attributions with each value's share of test rows strictly below it.

    The share comes from distributed exact ranks per feature, so no feature's
    rows are sorted in a single task. The importance table is stored once.
    """
    long = _long_attributions(spark, base_dir)
    top = cut_lineage(_importance(long).filter(F.col("rank") <= SUMMARY_FEATURES).select("pos", "rank"))
    rows = stats.with_share_below(long.join(F.broadcast(top), "pos"), ["pos"], "value", "value_pct")
    return rows.select(
        survey.KEY, "feature", "rank", "value", "shap", "value_pct", (F.col("value_pct") >= 0.5).alias("high"))


def shap_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    long = _long_attributions(spark, base_dir).filter(F.col("feature").isin(*DEPENDENCE_FEATURES))
    side = F.when(F.col("shap") > 0, "raises").when(F.col("shap") < 0, "lowers").otherwise("none")
    return long.select(survey.KEY, "feature", "value", "shap", side.alias("side"))


def inflection_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clinical value at which each key biomarker turns from lowering to raising predicted age."""
    attr = workspace(spark, base_dir).clinical_attributions()
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"clinical_{f}").alias("clinical"),
                                 F.col("shap")[survey.MODEL_FEATURES.index(f)].alias("shap")) for f in survey.CLINICAL_VALUES])
    found = sign_thresholds(attr.select(F.explode(entries).alias("e")).select("e.*"))
    features_ = spark.createDataFrame([(f,) for f in survey.CLINICAL_VALUES], "feature string")
    return features_.join(found, "feature", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def shap_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row: the nine largest |shap|, the rest as 'other', and running totals.

    Each row's 27 values are ordered and summed inside the row with array
    functions, so no shuffle or window is needed.
    """
    attr = workspace(spark, base_dir).test_attributions()
    names = F.array(*[F.lit(f) for f in survey.MODEL_FEATURES])
    entries = F.transform(F.arrays_zip(F.col("shap"), F.sequence(F.lit(0), F.size("shap") - 1).alias("i")),
                          lambda e: F.struct((-F.abs(e["shap"])).alias("k"), e["i"].alias("i"), e["shap"].alias("shap")))
    ordered = F.array_sort(entries)
    top = F.slice(ordered, 1, WATERFALL_TOP)
    rest = F.aggregate(F.slice(ordered, F.lit(WATERFALL_TOP + 1), F.size(ordered)), F.lit(0.0), lambda acc, e: acc + e["shap"])
    items = F.concat(
        F.transform(top, lambda e: F.struct(F.element_at(names, e["i"] + 1).alias("feature"), e["shap"].alias("shap"))),
        F.array(F.struct(F.lit("other").alias("feature"), rest.alias("shap"))))
    steps = F.transform(items, lambda e, i: F.struct(
        (i + 1).cast("int").alias("position"), e["feature"].alias("feature"), e["shap"].alias("shap"),
        (F.col("base_value") + F.aggregate(F.slice(items, 1, i + 1), F.lit(0.0),
                                           lambda acc, x: acc + x["shap"])).alias("cumulative")))
    return attr.select(survey.KEY, F.explode(steps).alias("e")).select(survey.KEY, "e.*")


# ---------------------------------------------------------------- clinical profiles

def _source_name(spark: SparkSession, path: str) -> str:
    """Names what is kept of a source of submissions.

    A folder that receives new files keeps its name. A single file has no later
    deliveries, so when it is rewritten it counts as another source.
    """
    single = spark.read.parquet(path).inputFiles()
    told = store.fingerprint(spark, [path]) if len(single) == 1 and single[0].endswith(path.rsplit("/", 1)[1]) else ""
    return hashlib.sha1(f"{path}|{told}".encode()).hexdigest()[:16]


def latest_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions merged into the kept table of latest versions (an idempotent upsert)."""
    source = sources.table_path(base_dir, "profile_submissions")
    folder = store.item(spark, "latest_profiles", _source_name(spark, source))
    before = store.newest(spark, folder)
    merged = prof.upsert_latest(spark.read.parquet(before) if before else None, _profiles(spark, base_dir))
    return spark.read.parquet(store.keep(spark, folder, lambda path: merged.write.parquet(path)))


def profile_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    validated = prof.validate(prof.latest_versions(_profiles(spark, base_dir)))
    bad = prof.violation_rows(validated)
    return _write_read(bad, new_dir(spark, "quarantine"))


def _valid_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.valid(prof.validate(prof.latest_versions(_profiles(spark, base_dir))))


def profile_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 27 model features of each valid current profile, scaled with the cohort's scaler."""
    feats = prof.profile_features(_valid_profiles(spark, base_dir), workspace(spark, base_dir).scaler())
    return feats.select("profile_id", *[F.col(f"`{c}`") for c in survey.MODEL_FEATURES])


def risk_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = prof.explode_flags(_valid_profiles(spark, base_dir), prof.risk_flag_structs())
    return rows.select("profile_id", "position", "e.flag", "e.target_waist", "e.sedentary_hours")


def protective_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = prof.explode_flags(_valid_profiles(spark, base_dir), prof.protective_flag_names())
    return rows.select("profile_id", "position", F.col("e").alias("flag"))


def _survey_values() -> list[F.Column]:
    """The survey's measurements under the names of the form's fields; non-response codes are NULL."""
    value = {f: F.col(c) for f, c in survey.PROFILE_SURVEY_COLUMNS.items()}
    value["sedentary"] = F.when(~value["sedentary"].isin(7777.0, 9999.0), value["sedentary"])
    return [v.alias(f) for f, v in value.items()]


def peer_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measurement of each valid profile, placed among survey adults of the same sex and age bracket."""
    fields = [f for f in survey.PROFILE_SURVEY_COLUMNS if f != "age"]
    keys = ["sex", "bracket", "field"]
    adults = cleaning.topcode_filter(_cohort(spark, base_dir)).select(
        fn.sex_label(F.col(survey.SEX)).alias("sex"), fn.age_bracket(F.col(survey.AGE)).alias("bracket"), *_survey_values())
    # Written as a table, since the rows are read more than once. A checkpoint would keep the conditions of the
    # validation with them, which Spark then combines in every possible way.
    profiles = _write_read(_valid_profiles(spark, base_dir).select(
        "profile_id", "sex", fn.age_bracket(F.col("age")).alias("bracket"), *fields), new_dir(spark, "valid_profiles"))
    rows = stats.long_form(profiles, fields, ids=["profile_id", "sex", "bracket"], column_name="field")
    peers = stats.long_form(adults, fields, ids=["sex", "bracket"], column_name="field")
    return reference.percentiles_among(rows, peers, keys).select("profile_id", "field", "value", "peers", "percentile")


def clinic_population_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the distribution of each clinic's submitted values lies from the adult cohort's, per field."""
    fields = list(survey.PROFILE_SURVEY_COLUMNS)
    adults = cleaning.topcode_filter(_cohort(spark, base_dir)).select(*_survey_values())
    rows = stats.long_form(prof.latest_versions(_profiles(spark, base_dir)), fields, ids=["clinic_id"], column_name="field")
    return reference.distribution_shift(rows, stats.long_form(adults, fields, column_name="field"), "clinic_id", ["field"])


def _scored_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid current profiles scored; invalid ones written to a quarantine table.

    The validated latest versions are stored once, so the version merge (a
    shuffle of every submission) runs once for both outputs.
    """
    ws = workspace(spark, base_dir)
    validated = _write_read(prof.validate(prof.latest_versions(_profiles(spark, base_dir))),
                            new_dir(spark, "validated_profiles"))
    prof.quarantined(validated).write.mode("overwrite").parquet(new_dir(spark, "quarantine"))
    return ws.score_valid_profiles(prof.valid(validated))


def profile_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _scored_profiles(spark, base_dir).select(
        "profile_id", "clinic_id", "predicted_age", "bio_age_gap", "gap_category", "risk_flags", "protective_flags")
    return _write_read(scored, new_dir(spark, "scored_profiles"))


def score_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = workspace(spark, base_dir)
    scored = _scored_profiles(spark, base_dir)
    attr = ws.explainer().attributions(
        scored, keys=("profile_id", "bio_age_gap", "gap_category", "risk_flags", "protective_flags"))
    return attr.select("profile_id", "predicted_age", "bio_age_gap", "gap_category", "base_value", "shap",
                       "risk_flags", "protective_flags")


def clinic_gap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _scored_profiles(spark, base_dir)
    return scored.groupBy("clinic_id").agg(
        F.count(F.lit(1)).cast("long").alias("profiles"),
        F.avg("bio_age_gap").alias("mean_gap"),
        F.avg((F.col("gap_category") == "Accelerated").cast("double")).alias("accelerated_share"),
        F.avg((~F.array_contains("risk_flags", survey.NO_FLAGS)).cast("double")).alias("any_risk_share"))


def cohort_risk_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each dashboard rule fires over adult cohort rows (unimputed values)."""
    rows = cleaning.topcode_filter(_cohort(spark, base_dir))
    whtr = fn.waist_height_ratio(F.col("BMXWAIST"), F.col("BMXHT"))
    sedentary = F.when(F.col("PAD680").isin(7777.0, 9999.0), F.lit(None)).otherwise(F.col("PAD680"))
    status = fn.smoking_status(F.col("SMQ020"), F.col("SMQ040"))
    risk = {
        "waist_to_height": whtr > survey.WHTR_RISK,
        "hba1c": F.col("LBXGH") >= survey.HBA1C_RISK,
        "tobacco": status.isin(survey.CURRENT, survey.FORMER),
        "sedentary": sedentary > survey.SEDENTARY_RISK,
    }
    protective = {
        "high_activity": _activity_level() == survey.PA_HIGH,
        "optimal_waist_to_height": whtr <= survey.WHTR_OPTIMAL,
        "optimal_hba1c": F.col("LBXGH") < survey.HBA1C_OPTIMAL,
        "never_smoker": status == survey.NEVER,
    }
    fired = lambda c: F.coalesce(c, F.lit(False))
    any_risk = reduce(lambda a, b: a | b, [fired(c) for c in risk.values()])
    rules = [("risk", k, fired(c)) for k, c in risk.items()] + [("risk", survey.NO_FLAGS, ~any_risk)]
    rules += [("protective", k, fired(c)) for k, c in protective.items()]
    totals = rows.agg(F.count(F.lit(1)).alias("__n"),
                      *[F.count_if(c).alias(f"{kind}:{name}") for kind, name, c in rules])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("flag"),
                 F.col(f"`{kind}:{name}`").cast("long").alias("rows"),
                 F.coalesce(F.try_divide(F.col(f"`{kind}:{name}`").cast("double"), F.col("__n").cast("double")),
                            F.lit(0.0)).alias("share"))
        for kind, name, _ in rules])).alias("r")).select("r.*")


# ---------------------------------------------------------------- sinks


def model_ready_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored model-ready rows: cleaned, derived, split, encoded and scaled on train rows."""
    return workspace(spark, base_dir).model_ready()
