"""Model, gap and attribution jobs against pandas, and what later runs find again."""

import functools
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from agelens import queries as q
from agelens import survey
from agelens.operators import models
from agelens.plans import workspace as plans
from agelens.sources.survey import table_path
from tests.test_profiles import  frame, row

SMALL = {"random_forest": {"num_trees": 3, "max_depth": 3}, "boosted_trees": {"rounds": 3}}


@pytest.fixture(scope="module")
def base(data_dir, tmp_path_factory):
    """A copy of the tables that a test may change."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in [*survey.CATALOG, "profile_submissions"]:
        shutil.copyfile(table_path(os.path.join(data_dir, "sf0.001"), name), table_path(folder, name))
    return folder


@pytest.fixture(autouse=True)
def small_models(monkeypatch):
    monkeypatch.setattr(q, "workspace", functools.partial(plans.workspace, **SMALL))


def test_leaderboard_and_best_model(spark, base):
    board = {r["model"]: r for r in q.age_model_training(spark, base).collect()}
    assert set(board) == set(survey.MODEL_ORDER)
    for name, job in (("random_forest", q.random_forest), ("boosted_trees", q.boosted_trees)):
        rows = job(spark, base).toPandas()
        error = rows["predicted_age"] - rows["RIDAGEYR"]
        assert board[name]["mae"] == pytest.approx(error.abs().mean())
        assert board[name]["rmse"] == pytest.approx(np.sqrt((error ** 2).mean()))
    ranked = sorted(board.values(), key=lambda r: (r["mae"], survey.MODEL_ORDER.index(r["model"])))
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]
    best = q.best_model(spark, base).collect()
    assert [(r["model"], r["mae"]) for r in best] == [(ranked[0]["model"], ranked[0]["mae"])]
    shown = {r["model"]: r for r in q.model_leaderboard(spark, base).collect()}
    assert all(shown[m]["mae"] == pytest.approx(board[m]["mae"], abs=0.00501) for m in board)


def test_forest_beats_the_train_mean(spark, base):
    rows = q.random_forest(spark, base).toPandas()
    mean = q.workspace(spark, base).train_rows().agg(F.avg("RIDAGEYR")).first()[0]
    assert (rows["predicted_age"] - rows["RIDAGEYR"]).abs().mean() < (rows["RIDAGEYR"] - mean).abs().mean()


def test_gaps_categories_and_extremes(spark, base):
    gaps = q.age_gap(spark, base).toPandas()
    assert np.allclose(gaps["bio_age_gap"], gaps["predicted_age"] - gaps["RIDAGEYR"])
    ends = {r["which"]: r for r in q.extreme_agers(spark, base).collect()}
    oldest = gaps.sort_values(["bio_age_gap", "SEQN"], ascending=[False, True]).iloc[0]
    youngest = gaps.sort_values(["bio_age_gap", "SEQN"]).iloc[0]
    assert ends["oldest"]["SEQN"] == oldest["SEQN"] and ends["youngest"]["SEQN"] == youngest["SEQN"]
    named = q.gap_category(spark, base).toPandas()
    want = np.select([named["bio_age_gap"] < -2.5, named["bio_age_gap"] > 2.5], ["Decelerated", "Accelerated"], "Concordant")
    assert (named["gap_category"] == want).all()


def test_gap_labels_at_their_bounds(spark):
    from agelens import functions as fn

    gaps = [-2.51, -2.5, -0.04, 0.0, 2.5, 2.51]
    rows = spark.createDataFrame([(i, g) for i, g in enumerate(gaps)], "i int, g double").select(
        "i", fn.gap_category(F.col("g")).alias("category"), fn.signed_one_decimal(F.col("g")).alias("text")).orderBy("i").collect()
    assert [r["category"] for r in rows] == ["Decelerated", *["Concordant"] * 4, "Accelerated"]
    assert [r["text"] for r in rows] == [f"{g:+.1f}" for g in gaps]


def test_model_rows_and_their_copies(spark, base):
    rows = q.model_ready_tables(spark, base)
    split = q.split_sink(spark, base)
    assert split.select(rows.columns).exceptAll(rows).count() == 0 and split.count() == rows.count()
    train = rows.filter("split = 'train'").toPandas()
    scaled = q.workspace(spark, base).scaler().getOrDefault("inputCols")
    varying = [c for c in scaled if train[c].std(ddof=0) > 0]
    assert len(varying) > 15
    assert np.allclose(train[varying].mean(), 0, atol=1e-9) and np.allclose(train[varying].std(ddof=0), 1, atol=1e-9)


def test_attribution_jobs(spark, base):
    attr = q.shap_values(spark, base).toPandas()
    phi = np.vstack(attr["shap"])
    assert np.allclose(attr["base_value"] + phi.sum(axis=1), attr["predicted_age"])
    mean = np.abs(phi).mean(axis=0)
    order = sorted(range(len(mean)), key=lambda i: (-mean[i], i))
    ranks = {r["feature"]: r for r in q.global_importance(spark, base).collect()}
    for place, i in enumerate(order, start=1):
        found = ranks[survey.MODEL_FEATURES[i]]
        assert found["mean_abs_shap"] == pytest.approx(mean[i]) and (mean[i] == 0 or found["rank"] == place)
    summary = q.shap_summary(spark, base).toPandas()
    for _, part in summary.groupby("feature"):
        values = part["value"].to_numpy()
        below = (values[None, :] < values[:, None]).mean(axis=1)
        assert len(part) == len(attr) and np.allclose(part["value_pct"], below)
    sides = q.shap_dependence(spark, base).toPandas()
    assert (np.select([sides["shap"] > 0, sides["shap"] < 0], ["raises", "lowers"], "none") == sides["side"]).all()
    steps = q.shap_waterfall(spark, base).toPandas().sort_values("position").groupby("SEQN")["cumulative"].last()
    ages = attr.groupby("SEQN")["predicted_age"].last()
    assert np.allclose(steps.sort_index(), ages.sort_index())


def test_thresholds_agree_with_most_attributions(spark, base):
    rows = q.workspace(spark, base).clinical_attributions().toPandas()
    filled = q.workspace(spark, base).imputer().statistics()
    raw = q.workspace(spark, base).split_rows().filter("split = 'test'").toPandas()
    assert np.allclose(np.sort(rows["clinical_log_LBXGH"]), np.sort(raw["LBXGH"].fillna(filled["LBXGH"])))
    found = {r["feature"]: r for r in q.inflection_thresholds(spark, base).collect()}
    assert set(found) == set(survey.CLINICAL_VALUES)
    for feature, best in found.items():
        x = rows[f"clinical_{feature}"].to_numpy()
        shap = np.vstack(rows["shap"])[:, survey.MODEL_FEATURES.index(feature)]
        agree = {t: ((x < t) == (shap <= 0)).mean() for t in np.unique(x)}
        top = max(agree.values())
        assert best["n"] == len(x) and best["agreement"] == pytest.approx(top)
        assert best["threshold"] == min(t for t, a in agree.items() if a == top)
        for name, part in (("mean_below", shap[x < best["threshold"]]), ("mean_from", shap[x >= best["threshold"]])):
            assert best[name] is None if not len(part) else best[name] == pytest.approx(part.mean(), abs=1e-9)


def test_adjusted_gap_is_free_of_age(spark, base):
    rows = q.age_adjusted_gap(spark, base).toPandas()
    slope, start = np.polyfit(rows["RIDAGEYR"], rows["bio_age_gap"], 1)
    assert np.allclose(rows["adjusted_gap"], rows["bio_age_gap"] - start - slope * rows["RIDAGEYR"], atol=1e-8)
    assert abs(rows["adjusted_gap"].mean()) < 1e-9 and abs(np.corrcoef(rows["adjusted_gap"], rows["RIDAGEYR"])[0, 1]) < 1e-9


def test_scores_within_each_sex(spark, base):
    rows = q.sex_adjusted_scores(spark, base).toPandas()
    assert len(rows) == q.model_ready_tables(spark, base).count()
    for label, part in rows.groupby("sex_label"):
        train = part[part["split"] == "train"]
        for c, z in (("LBXHGB", "hemoglobin_z"), ("LBXSCR", "creatinine_z")):
            assert np.allclose(part[z], (part[c] - train[c].mean()) / train[c].std(ddof=0)), label
    assert rows[rows["sex_label"].isna()]["hemoglobin_z"].isna().all()


def test_partial_records_are_scored_without_fitting(spark, base, monkeypatch):
    q.age_model_training(spark, base)
    monkeypatch.setattr(plans, "_WORKSPACES", {})  # what a new process starts with

    def no_fit(*_, **__):
        raise AssertionError("fitted again")

    monkeypatch.setattr(models, "fit_model", no_fit)
    monkeypatch.setattr(plans.features, "fit_preparation", no_fit)
    found = q.partial_record_scoring(spark, base).toPandas()
    tables = {name: spark.read.parquet(table_path(base, name)).toPandas() for name in survey.CATALOG}
    adults = tables.pop("demographics").query("18 <= RIDAGEYR < 80")
    want = {k: [name for name, t in tables.items() if k not in set(t["SEQN"])] for k in adults["SEQN"]}
    want = {k: missing for k, missing in want.items() if missing}
    assert {r.SEQN: list(r.missing_tables) for r in found.itertuples()} == want
    assert not set(found["SEQN"]) & set(q.cohort_merge(spark, base).toPandas()["SEQN"])
    assert np.allclose(found["bio_age_gap"], found["predicted_age"] - found["RIDAGEYR"])


def test_later_processes_reuse_models_until_tables_change(spark, base, monkeypatch):
    before = q.cohort_scoring(spark, base)
    monkeypatch.setattr(plans, "_WORKSPACES", {})  # what a new process starts with

    def no_fit(*_, **__):
        raise AssertionError("trained again")

    with monkeypatch.context() as patch:
        patch.setattr(models, "fit_model", no_fit)
        assert q.cohort_scoring(spark, base).exceptAll(before).count() == 0
    path = table_path(base, "smoking")
    rows = spark.read.parquet(path).toPandas()
    tag = q.workspace(spark, base).tag
    rows.iloc[1:].to_parquet(path)
    assert q.workspace(spark, base).tag != tag
    assert q.merge_funnel(spark, base).count() > 0


def _deliver(spark, folder, name, rows):
    """Made-up submissions as one more file of a table."""
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    pq.write_table(frame(spark, rows).toArrow(), f"{folder}/{name}.parquet")


def test_cross_validation_scores_every_model(spark, base):
    scores = {r["model"]: r for r in q.cross_validated_metrics(spark, base, k=2).collect()}
    assert set(scores) == set(survey.MODEL_ORDER)
    assert all(r["mean_mae"] > 0 and r["std_mae"] is not None for r in scores.values())
