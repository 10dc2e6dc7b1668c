"""Clinical profile submissions: latest version, validation, features and flags.

A clinic may deliver one profile several times. Every job here first keeps one
version per ``profile_id``: greatest ``received_at``, then greatest
``submitted_at``, then the smallest row comparing columns in table order with
NULL first. That choice is a ``min`` over one struct per row, so it is a hash
aggregate with map-side partial aggregation on the (never skewed) profile key;
the one very large clinic does not matter for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agelens import functions as fn
from agelens import survey

TIME_COLUMNS = ("received_at", "submitted_at")


def version_order(df: DataFrame) -> Column:
    """A struct whose minimum is the winning version of a profile."""
    rest = [F.col(f"`{c}`") for c in df.columns]
    return F.struct(
        (-F.unix_micros(F.col("received_at"))).alias("__r"),
        (-F.unix_micros(F.col("submitted_at"))).alias("__s"),
        *rest)


def latest_versions(df: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per profile_id: its winning version (columns as read).

    With ``with_copies`` a ``copies`` column counts the rows of the profile.
    """
    cols = df.columns
    aggs = [F.min(version_order(df)).alias("__v")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = df.groupBy("profile_id").agg(*aggs)
    keep = [F.col(f"__v.`{c}`").alias(c) for c in cols]
    if with_copies:
        keep.append(F.col("copies").cast("long"))
    return out.select(*keep)


def upsert_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into a latest-version table; merging the same batch again changes nothing."""
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_versions(rows)


# ---------------------------------------------------------------- validation

def _violation(field: str) -> Column:
    c = F.col(field)
    if field in survey.PROFILE_RANGES:
        lo, hi = survey.PROFILE_RANGES[field]
        bad = c.isNull() | ~c.between(F.lit(lo), F.lit(hi))
    else:
        bad = c.isNull() | ~c.isin(*survey.PROFILE_LABELS[field])
    return F.when(bad, F.lit(field))


def violations(fields=survey.PROFILE_FIELDS) -> Column:
    """ARRAY<STRING> of violated fields in form order; empty for a valid profile."""
    return F.array_compact(F.array(*[_violation(f) for f in fields]))


def validate(profiles: DataFrame) -> DataFrame:
    """Adds ``violations``; callers split valid rows from quarantined ones on its size."""
    return profiles.withColumn("violations", violations())


def violation_rows(validated: DataFrame) -> DataFrame:
    """(profile_id, field) for each violated field."""
    return validated.select("profile_id", F.explode("violations").alias("field"))


def valid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.size("violations") == 0).drop("violations")


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.filter(F.size("violations") > 0)


# ---------------------------------------------------------------- derived values and flags

def whtr() -> Column:
    return fn.waist_height_ratio(F.col("waist"), F.col("height"))


def risk_flag_structs() -> Column:
    """ARRAY<STRUCT<flag, target_waist, sedentary_hours>> of firing risk rules in rule order."""
    null = F.lit(None).cast("double")
    rules = [
        (whtr() > survey.WHTR_RISK, "waist_to_height", F.lit(0.5) * F.col("height"), null),
        (F.col("hba1c") >= survey.HBA1C_RISK, "hba1c", null, null),
        (F.col("smoking").isin(survey.CURRENT, survey.FORMER), "tobacco", null, null),
        (F.col("sedentary") > survey.SEDENTARY_RISK, "sedentary", null, F.col("sedentary") / F.lit(60.0)),
    ]
    fired = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("flag"), tw.cast("double").alias("target_waist"),
                              sh.cast("double").alias("sedentary_hours")))
        for cond, name, tw, sh in rules]))
    none = F.array(F.struct(F.lit(survey.NO_FLAGS).alias("flag"), null.alias("target_waist"),
                            null.alias("sedentary_hours")))
    return F.when(F.size(fired) > 0, fired).otherwise(none)


def protective_flag_names() -> Column:
    rules = [
        (F.col("pa_level") == survey.PA_HIGH, "high_activity"),
        (whtr() <= survey.WHTR_OPTIMAL, "optimal_waist_to_height"),
        (F.col("hba1c") < survey.HBA1C_OPTIMAL, "optimal_hba1c"),
        (F.col("smoking") == survey.NEVER, "never_smoker"),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in rules]))


def risk_flag_names() -> Column:
    return F.transform(risk_flag_structs(), lambda s: s["flag"])


def explode_flags(df: DataFrame, flags: Column) -> DataFrame:
    """(profile_id, position, element) with position 1, 2, ... in rule order."""
    return df.select("profile_id", F.posexplode(flags).alias("pos", "e")).select(
        "profile_id", (F.col("pos") + 1).cast("int").alias("position"), "e")


# ---------------------------------------------------------------- model features

def profile_features(valid_profiles: DataFrame, scaler) -> DataFrame:
    """The 27 model features of each profile, scaled with the saved scaler.

    Logs of the raw labs; sedentary minutes capped at a fixed 720 before the
    log; activity level mapped to fixed weekly minutes; waist-to-height ratio and
    body mass index from the inputs; every profile counts as a fasting sample.
    """
    minutes = F.lit(None).cast("double")
    for label, m in survey.PROFILE_ACTIVITY_MINUTES.items():
        minutes = F.when(F.col("pa_level") == label, F.lit(m)).otherwise(minutes)
    raw = {
        "log_LBXSCR": F.log1p(F.col("creatinine")),
        "log_LBXSGL": F.log1p(F.col("glucose")),
        "log_LBXSTR": F.log1p(F.col("triglycerides")),
        "log_LBXGH": F.log1p(F.col("hba1c")),
        "log_LBXSGTSI": F.log1p(F.col("ggt")),
        "log_LBXSATSI": F.log1p(F.col("alt")),
        "log_PAD680": F.log1p(F.least(F.col("sedentary").cast("double"), F.lit(survey.PROFILE_SEDENTARY_CAP))),
        "WHtR": whtr(),
        "total_pa_min_wk": minutes,
        "LBXHGB": F.col("hemoglobin"), "LBXTC": F.col("cholesterol"), "LBXSUA": F.col("uric_acid"),
        "LBXSCA": F.col("calcium"), "LBXWBCSI": F.col("wbc"), "LBXRBCSI": F.col("rbc"),
        "LBXPLTSI": F.col("platelets"), "LBXMCVSI": F.col("mcv"),
        "BMXHT": F.col("height"), "BMXWT": F.col("weight"), "BMXWAIST": F.col("waist"),
        "BMXBMI": fn.body_mass_index(F.col("weight"), F.col("height")),
    }
    scaled = {name: scaler.scaled(name, expr.cast("double")) for name, expr in raw.items()}
    extra = {
        "INDFMPIR": F.col("pir").cast("double"),
        "was_fasting_sample": F.lit(1.0),
        "sex_encoded": fn.binary_encode(F.col("sex"), "Male").cast("double"),
        "pa_level_encoded": fn.ordinal_encode(F.col("pa_level"), survey.PA_LEVELS).cast("double"),
        f"smoking_{survey.FORMER}": fn.one_hot(F.col("smoking"), survey.FORMER).cast("double"),
        f"smoking_{survey.CURRENT}": fn.one_hot(F.col("smoking"), survey.CURRENT).cast("double"),
    }
    feats = {**scaled, **extra}
    return valid_profiles.select("*", *[feats[c].alias(c) for c in survey.MODEL_FEATURES])
