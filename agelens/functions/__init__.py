"""Column expressions for the survey's derived values.

Every function returns a ``Column`` built from Spark SQL built-ins, so derived
values stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agelens import survey


def col(name: str) -> Column:
    """A column reference that tolerates spaces in the name."""
    return F.col(f"`{name}`")


def log1p_clipped(c: Column) -> Column:
    """ln(1 + max(c, 0)); NULL stays NULL."""
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c))


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def waist_height_ratio(waist: Column, height: Column) -> Column:
    return ratio(waist, height)


def body_mass_index(weight_kg: Column, height_cm: Column) -> Column:
    """kg / (cm / 100)^2."""
    return F.try_divide(weight_kg.cast("double"), F.pow(height_cm.cast("double") / 100.0, 2))


def sentinel_clean(c: Column, codes=survey.SENTINEL_CODES) -> Column:
    """NULL and non-response codes become 0.0."""
    return F.when(c.isNull() | c.isin(*codes), F.lit(0.0)).otherwise(c.cast("double"))


def weekly_minutes(freq: Column, unit: Column, minutes: Column) -> Column:
    """Minutes per week from frequency, unit code and minutes per session.

    Codes and NULLs count 0. Units are exact strings: D 7, W 1, M 1/4.33, Y 1/52,
    anything else 0. Computed as q * d * multiplier in doubles.
    """
    q, d = sentinel_clean(freq), sentinel_clean(minutes)
    mult = F.lit(0.0)
    for code, m in reversed(list(survey.UNIT_PER_WEEK.items())):
        mult = F.when(unit == F.lit(code), F.lit(m)).otherwise(mult)
    mult = F.coalesce(mult, F.lit(0.0))
    return F.when((q <= 0) | (d <= 0), F.lit(0.0)).otherwise(q * d * mult)


def total_activity(moderate=survey.MODERATE, vigorous=survey.VIGOROUS) -> Column:
    """Moderate-equivalent minutes per week: moderate + 2 x vigorous."""
    mod = weekly_minutes(*[F.col(c) for c in moderate])
    vig = weekly_minutes(*[F.col(c) for c in vigorous])
    return mod + F.lit(2.0) * vig


def activity_level(minutes: Column) -> Column:
    """< 150 Low; 150..300 Medium (both edges); above 300 High. NULL stays NULL."""
    return (F.when(minutes < 150, F.lit(survey.PA_LOW))
            .when(minutes <= 300, F.lit(survey.PA_MEDIUM))
            .when(minutes > 300, F.lit(survey.PA_HIGH)))


def smoking_status(smq020: Column, smq040: Column) -> Column:
    """First-match rule of the feature preparation; never NULL."""
    return (F.when(smq020 == 2, F.lit(survey.NEVER))
            .when(smq040.isin(1.0, 2.0), F.lit(survey.CURRENT))
            .when(smq040 == 3, F.lit(survey.FORMER))
            .otherwise(F.lit(survey.NEVER)))


def smoking_status_strict(smq020: Column, smq040: Column) -> Column:
    """Exploration rule: an unknown gate answer stays NULL."""
    return (F.when(smq020 == 2, F.lit(survey.NEVER))
            .when((smq020 == 1) & (smq040 == 3), F.lit(survey.FORMER))
            .when(smq020 == 1, F.lit(survey.CURRENT)))


def sex_label(code: Column) -> Column:
    """1 Male, 2 Female, anything else NULL."""
    return F.when(code == 1, F.lit("Male")).when(code == 2, F.lit("Female"))


def age_bracket(age: Column) -> Column:
    """Right-closed brackets (17,34], (34,49], (49,64], (64,80]; NULL outside."""
    out = None
    for label, lo, hi in survey.AGE_BRACKETS:
        cond = (age > lo) & (age <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def age_ordinal(age: Column) -> Column:
    out = None
    for i, (_, lo, hi) in enumerate(survey.AGE_BRACKETS):
        cond = (age > lo) & (age <= hi)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out.cast("int")


def binary_encode(label: Column, positive: str = "Male") -> Column:
    """1 when the label equals ``positive``, else 0 (NULL included)."""
    return label.eqNullSafe(F.lit(positive)).cast("long")


def ordinal_encode(label: Column, levels=survey.PA_LEVELS, default: int = 0) -> Column:
    """Position of the label in ``levels``; ``default`` for anything else."""
    out = F.lit(default)
    for i, level in reversed(list(enumerate(levels))):
        out = F.when(label.eqNullSafe(F.lit(level)), F.lit(i)).otherwise(out)
    return out.cast("long")


def one_hot(label: Column, level: str) -> Column:
    return label.eqNullSafe(F.lit(level)).cast("long")


def gap_category(gap: Column, band: float = survey.GAP_BAND) -> Column:
    """Decelerated below -band, Accelerated above +band, else Concordant."""
    return (F.when(gap < -band, F.lit("Decelerated"))
            .when(gap > band, F.lit("Accelerated"))
            .when(gap.isNotNull(), F.lit("Concordant")))


def signed_one_decimal(x: Column) -> Column:
    """Value rounded to the nearest tenth (ties to even) with its sign: '+0.0', '-0.4', '+3.2'.

    A small negative value keeps its minus sign ('-0.0').
    """
    text = F.format_number(F.abs(x), 1)
    text = F.regexp_replace(text, ",", "")
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("+")), text)
