"""One survey dataset's derived tables and fitted artifacts, built once and kept.

A ``Workspace`` reads the survey tables of a folder, joins the cohort, splits it,
fits the preparation, builds the model-ready rows, trains the four age models
and selects the winner. Each intermediate is written as Parquet (or saved with
ML persistence) under the session's checkpoint folder: this cuts lineage, lets a
lost executor's work be recomputed from a stored table rather than from the raw
scan, and lets later jobs and later processes reuse the artifacts. They belong to
a fingerprint of the survey files, so changed tables are built and trained anew.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agelens import store, survey
from agelens.operators import cohort as cohort_ops
from agelens.operators import models as model_ops
from agelens.operators.cleaning import GroupScaler, GroupScalerModel
from agelens.plans import features
from agelens.session import configure
from agelens.sources.survey import load_survey, table_path

# Part of every artifact's folder: raise it when a change of code makes stored ones outdated.
EDITION = 3
# Model fits that run at the same time. Each is a long chain of short jobs, which alone would leave most cores idle.
FITS_AT_ONCE = 4

_WORKSPACES: dict[tuple, "Workspace"] = {}
_LOCK = threading.Lock()


def workspace(spark: SparkSession, base_dir: str, **model_settings) -> "Workspace":
    """The workspace of a survey folder as its files are now."""
    base_dir = base_dir.rstrip("/")
    files = store.fingerprint(spark, [table_path(base_dir, name) for name in survey.CATALOG])
    settings = hashlib.sha1(repr(sorted(model_settings.items())).encode()).hexdigest()[:10]
    key = (spark.sparkContext.applicationId, base_dir, files, settings)
    with _LOCK:
        if key not in _WORKSPACES:
            _WORKSPACES[key] = Workspace(spark, base_dir, f"{EDITION}-{files}-{settings}", model_settings)
        return _WORKSPACES[key]


class Workspace:
    def __init__(self, spark: SparkSession, base_dir: str, tag: str, model_settings: dict | None = None):
        self.spark = configure(spark)
        self.base_dir = base_dir
        self.tag = tag
        self.model_settings = model_settings or {}
        self._cache: dict[str, object] = {}
        self._lock = threading.RLock()
        self._locks: dict[str, threading.Lock] = {}

    # ---------------------------------------------------------------- helpers
    def item(self, name: str) -> str:
        """Where an artifact of these tables is kept."""
        return store.item(self.spark, "survey", self.tag, name)

    def _once(self, name: str, build):
        """Build an artifact once; different artifacts may be built concurrently."""
        with self._lock:
            if name in self._cache:
                return self._cache[name]
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            with self._lock:
                if name in self._cache:
                    return self._cache[name]
            value = build()
            with self._lock:
                self._cache[name] = value
            return value

    def _kept(self, name: str, write) -> str:
        """The path of an artifact, from an earlier run if there is one, else written with ``write(path)``."""
        return self._once(f"path:{name}", lambda: store.newest(self.spark, self.item(name))
                          or store.keep(self.spark, self.item(name), write))

    def _stored(self, name: str, build) -> DataFrame:
        """A table built once, written to the workspace and read back."""
        return self.spark.read.parquet(self._kept(name, lambda path: build().write.parquet(path)))

    # ---------------------------------------------------------------- tables
    def tables(self) -> dict[str, DataFrame]:
        return load_survey(self.spark, self.base_dir)

    def cohort(self) -> DataFrame:
        """The joined cohort (lazy plan over the typed survey tables)."""
        return cohort_ops.merge_tables(self.tables())

    def stored_cohort(self) -> DataFrame:
        return self._stored("cohort", self.cohort)

    def split_rows(self) -> DataFrame:
        """Adult cohort rows with their train/test label, stored once."""
        return self._stored("split_rows", lambda: features.split_cohort(self.stored_cohort()))

    # ---------------------------------------------------------------- preparation
    def preparation(self) -> PipelineModel:
        path = self._kept("preparation", lambda path: features.fit_preparation(self.split_rows()).save(path))
        return self._once("preparation", lambda: PipelineModel.load(path))

    def model_ready(self) -> DataFrame:
        return self._stored("model_ready", lambda: self.preparation().transform(self.split_rows()))

    def train_rows(self) -> DataFrame:
        return self.model_ready().filter(F.col("split") == "train")

    def test_rows(self) -> DataFrame:
        return self.model_ready().filter(F.col("split") == "test")

    def clinical_rows(self) -> DataFrame:
        """The model-ready rows before scaling, with values filled and derived in clinical units."""
        def build():
            steps = [s for s in self.preparation().stages if not isinstance(s, features.PopulationScalerModel)]
            return PipelineModel(stages=steps).transform(self.split_rows())
        return self._stored("clinical_rows", build)

    # ---------------------------------------------------------------- models
    def model(self, name: str) -> PipelineModel:
        def build():
            fitted = []

            def fit(path):
                train = model_ops.training_input(self.train_rows())
                try:
                    fitted.append(model_ops.fit_model(name, train, **self.model_settings.get(name, {})))
                    model_ops.save(fitted[0], path)
                finally:
                    train.unpersist()
            path = self._kept(f"model-{name}", fit)
            return fitted[0] if fitted else model_ops.load(path)
        return self._once(f"model:{name}", build)

    def predictions(self, name: str, rows: DataFrame | None = None) -> DataFrame:
        rows = self.test_rows() if rows is None else rows
        return model_ops.predict(self.model(name), rows)

    def fit_all(self, names=survey.MODEL_ORDER) -> None:
        """Fit the models concurrently: each fit is a chain of Spark jobs, and
        boosting's many short rounds leave the cluster idle between jobs."""
        with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
            list(pool.map(self.model, reversed(names)))  # the slowest first

    def leaderboard(self) -> DataFrame:
        def build():
            self.fit_all()
            return model_ops.leaderboard({name: self.predictions(name) for name in survey.MODEL_ORDER})
        return self._stored("leaderboard", build)

    def best_name(self) -> str:
        def make():
            row = self.leaderboard().filter(F.col("selected")).select("model").first()
            return row["model"]
        return self._once("best_name", make)

    def best_model_path(self) -> str:
        return self._kept("best_model", lambda path: model_ops.save(self.model(self.best_name()), path))

    def best_model(self) -> PipelineModel:
        """The chosen model. What is loaded already is not read again from its saved copy."""
        self.best_model_path()
        return self.model(self.best_name())

    def test_gaps(self) -> DataFrame:
        """Test rows with predicted_age and bio_age_gap under the chosen model, stored once."""
        return self._stored("test_gaps", lambda: model_ops.predict(self.best_model(), self.test_rows()).withColumn(
            "bio_age_gap", F.col("predicted_age") - F.col(survey.AGE)))

    # ---------------------------------------------------------------- fitted steps
    def scaler(self):
        return features.stage(self.preparation(), features.PopulationScalerModel)

    def imputer(self):
        return features.stage(self.preparation(), features.MedianImputerModel)

    def capper(self):
        return features.stage(self.preparation(), features.PercentileCapperModel)

    def sex_scaler(self) -> GroupScalerModel:
        """Scores of hemoglobin and creatinine within each sex, fitted on train rows."""
        scaler = GroupScaler(groupCol="sex_label", inputCols=["LBXHGB", "LBXSCR"], outputCols=["hemoglobin_z", "creatinine_z"],
                             fitFilterCol="split", fitFilterValue="train")
        path = self._kept("sex_scaler", lambda path: scaler.fit(self.clinical_rows()).save(path))
        return self._once("sex_scaler", lambda: GroupScalerModel.load(path))

    def explainer(self):
        from agelens.operators.explain import Explainer
        return self._once("explainer", lambda: Explainer(
            self.spark, self.best_model_path(), self.train_rows(), self.best_model()))

    def test_attributions(self) -> DataFrame:
        """Attributions of every test row under the chosen model, stored once."""
        return self._stored("test_attributions", lambda: self.explainer().attributions(self.test_rows()))

    def clinical_attributions(self) -> DataFrame:
        """As ``test_attributions``, with the clinical values behind some features as columns ``clinical_<feature>``, stored once."""
        def build():
            values = {f"clinical_{feature}": F.col(c) for feature, c in survey.CLINICAL_VALUES.items()}
            rows = self.scaler().transform(self.clinical_rows().filter(F.col("split") == "test").withColumns(values))
            return self.explainer().attributions(rows, keys=(survey.KEY, *values))
        return self._stored("clinical_attributions", build)

    # ---------------------------------------------------------------- profiles
    def score_valid_profiles(self, valid_profiles: DataFrame) -> DataFrame:
        """Predicted age, gap, category and flags of validated profiles."""
        from agelens import functions as fn
        from agelens.operators import profiles as prof
        feats = prof.profile_features(valid_profiles, self.scaler())
        pred = model_ops.predict(self.best_model(), feats)
        gap = F.col("predicted_age") - F.col("age").cast("double")
        return (pred.withColumn("bio_age_gap", gap)
                .withColumn("gap_category", fn.gap_category(F.col("bio_age_gap")))
                .withColumn("risk_flags", prof.risk_flag_names())
                .withColumn("protective_flags", prof.protective_flag_names()))
