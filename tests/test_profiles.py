"""Profile versions, validation, flags, upserts and the restartable stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from agelens.operators import profiles as prof

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
# Made-up clinical profiles for the tests, with a few deliberately invalid labels.
BASE = dict(clinic_id=7, age=52, sex="Female", height=165.0, weight=70.0, waist=80.0, glucose=95.0, hba1c=5.3,
            cholesterol=190.0, triglycerides=120.0, creatinine=0.9, uric_acid=5.0, calcium=9.5, alt=20.0, ggt=20.0,
            wbc=6.0, rbc=4.5, platelets=250.0, mcv=90.0, hemoglobin=13.5, sedentary=300,
            pa_level="Medium (150-300m/wk)", smoking="Never Smoker", pir=2.5)
COLUMNS = ["profile_id", "clinic_id", "submitted_at", "received_at", "age", "sex", "height", "weight", "waist", "glucose",
           "hba1c", "cholesterol", "triglycerides", "creatinine", "uric_acid", "calcium", "alt", "ggt", "wbc", "rbc",
           "platelets", "mcv", "hemoglobin", "sedentary", "pa_level", "smoking", "pir"]
SCHEMA = ("profile_id long, clinic_id long, submitted_at timestamp, received_at timestamp, age int, sex string, "
          "height double, weight double, waist double, glucose double, hba1c double, cholesterol double, "
          "triglycerides double, creatinine double, uric_acid double, calcium double, alt double, ggt double, wbc double, "
          "rbc double, platelets double, mcv double, hemoglobin double, sedentary int, pa_level string, smoking string, pir double")


def row(pid, received_minutes=0, submitted_minutes=0, **changes):
    values = dict(BASE, profile_id=pid, submitted_at=T0 + dt.timedelta(minutes=submitted_minutes),
                  received_at=T0 + dt.timedelta(minutes=received_minutes), **changes)
    return tuple(values[c] for c in COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_version_wins_then_smallest_row(spark):
    rows = [row(1, 0, age=40), row(1, 5, age=41), row(1, 5, age=39, submitted_minutes=1), row(2, 0, age=60),
            row(2, 0, age=30), row(3, 0), row(3, 0)]
    got = {r["profile_id"]: r["age"] for r in prof.latest_versions(frame(spark, rows)).collect()}
    assert got == {1: 39, 2: 30, 3: 52}


def test_validation_lists_every_violation(spark):
    rows = [row(1), row(2, sex="male", age=17, hba1c=None), row(3, pa_level="High", smoking="Ex-Smoker", pir=5.0),
            row(4, sex=" Female", waist=160.0, sedentary=901)]
    got = prof.violation_rows(prof.validate(frame(spark, rows))).collect()
    assert sorted((r["profile_id"], r["field"]) for r in got) == sorted([
        (2, "age"), (2, "sex"), (2, "hba1c"), (3, "pa_level"), (3, "smoking"), (4, "sex"), (4, "sedentary")])


def test_flag_boundaries(spark):
    rows = [row(1, waist=0.55 * 200.0, height=200.0, hba1c=5.7, sedentary=540, smoking="Former Smoker"),
            row(2, waist=100.0, height=200.0, hba1c=5.4, pa_level="High (>300m/wk)"),
            row(3, waist=120.0, height=200.0, hba1c=5.3, sedentary=541)]
    df = frame(spark, rows)
    risk = prof.explode_flags(df, prof.risk_flag_structs()).select("profile_id", "position", "e.*").collect()
    got = {(r["profile_id"], r["position"], r["flag"]) for r in risk}
    assert got == {(1, 1, "hba1c"), (1, 2, "tobacco"), (2, 1, "no_flags"), (3, 1, "waist_to_height"), (3, 2, "sedentary")}
    hours = [r["sedentary_hours"] for r in risk if r["flag"] == "sedentary"]
    assert hours == [541 / 60]
    protect = prof.explode_flags(df, prof.protective_flag_names()).collect()
    assert {(r["profile_id"], r["e"]) for r in protect} == {
        (2, "high_activity"), (2, "optimal_waist_to_height"), (2, "never_smoker"),
        (3, "optimal_hba1c"), (3, "never_smoker")}


def test_upsert_is_idempotent_and_keeps_newest(spark):
    first = frame(spark, [row(1, 0, age=40), row(2, 0)])
    later = frame(spark, [row(1, 10, age=41), row(2, -5, age=70)])
    merged = prof.upsert_latest(prof.upsert_latest(None, first), later)
    again = prof.upsert_latest(merged, later)
    got = {r["profile_id"]: r["age"] for r in again.collect()}
    assert got == {1: 41, 2: 52}
    assert again.exceptAll(merged).count() == 0


def _score(valid):
    return (valid.withColumn("predicted_age", F.col("age").cast("double") + 1.0)
            .withColumn("bio_age_gap", F.lit(1.0)).withColumn("gap_category", F.lit("Concordant"))
            .withColumn("risk_flags", prof.risk_flag_names()).withColumn("protective_flags", prof.protective_flag_names()))


def test_profile_features_match_direct_formulas(spark):
    import math

    from agelens import survey
    from agelens.operators.cleaning import PopulationScalerModel

    scaled_cols = survey.MODEL_FEATURES[:21]
    means = [float(i) for i in range(21)]
    stds = [1.0 + i / 10 for i in range(21)]
    scaler = PopulationScalerModel(inputCols=scaled_cols, means=means, stds=stds)
    rows = [row(1), row(2, sex="Male", sedentary=900, pa_level="High (>300m/wk)", smoking="Current Smoker"),
            row(3, pa_level="Low (<150m/wk)", smoking="Former Smoker", sedentary=0, height=180.0, waist=99.0)]
    got = {r["profile_id"]: r for r in prof.profile_features(frame(spark, rows), scaler).collect()}
    minutes = {"Low (<150m/wk)": 60.0, "Medium (150-300m/wk)": 210.0, "High (>300m/wk)": 450.0}
    for values in rows:
        p = dict(zip(COLUMNS, values))
        raw = {
            "log_LBXSCR": math.log1p(p["creatinine"]), "log_LBXSGL": math.log1p(p["glucose"]),
            "log_LBXSTR": math.log1p(p["triglycerides"]), "log_LBXGH": math.log1p(p["hba1c"]),
            "log_LBXSGTSI": math.log1p(p["ggt"]), "log_LBXSATSI": math.log1p(p["alt"]),
            "log_PAD680": math.log1p(min(p["sedentary"], 720)), "WHtR": p["waist"] / p["height"],
            "total_pa_min_wk": minutes[p["pa_level"]], "LBXHGB": p["hemoglobin"], "LBXTC": p["cholesterol"],
            "LBXSUA": p["uric_acid"], "LBXSCA": p["calcium"], "LBXWBCSI": p["wbc"], "LBXRBCSI": p["rbc"],
            "LBXPLTSI": p["platelets"], "LBXMCVSI": p["mcv"], "BMXHT": p["height"], "BMXWT": p["weight"],
            "BMXWAIST": p["waist"], "BMXBMI": p["weight"] / (p["height"] / 100) ** 2,
        }
        out = got[p["profile_id"]]
        for i, c in enumerate(scaled_cols):
            assert out[c] == pytest.approx((raw[c] - means[i]) / stds[i], rel=1e-12, abs=1e-12), c
        assert out["INDFMPIR"] == p["pir"] and out["was_fasting_sample"] == 1.0
        assert out["sex_encoded"] == (1.0 if p["sex"] == "Male" else 0.0)
        assert out["pa_level_encoded"] == ["Low (<150m/wk)", "Medium (150-300m/wk)", "High (>300m/wk)"].index(p["pa_level"])
        assert out["smoking_Former Smoker"] == (1.0 if p["smoking"] == "Former Smoker" else 0.0)
        assert out["smoking_Current Smoker"] == (1.0 if p["smoking"] == "Current Smoker" else 0.0)
