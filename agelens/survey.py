"""Survey layout: table catalog, column roles, labels and clinical thresholds.

Everything a job needs to know about the health survey lives here as plain
configuration, so operators stay parameterised by column lists.
"""

from __future__ import annotations

KEY = "SEQN"
AGE = "RIDAGEYR"
SEX = "RIAGENDR"
# Sampling design: exam weight, stratum, and sampling unit within its stratum.
WEIGHT, STRATUM, UNIT = "WTMEC2YR", "SDMVSTRA", "SDMVPSU"

# Survey tables in catalog order; the order is also the join order and decides
# which table keeps a column name that appears twice.
CATALOG = (
    "demographics",
    "body_measures",
    "biochemistry",
    "glycohemoglobin",
    "cholesterol",
    "smoking",
    "blood_count",
    "physical_activity",
)

# Declared columns of each survey table. Every column is DOUBLE except the key
# (BIGINT) and the two activity unit codes (STRING).
TABLE_COLUMNS = {
    "demographics": ["SEQN", "RIDSTATR", "RIAGENDR", "RIDAGEYR", "RIDRETH3", "DMDEDUC2",
                     "INDFMPIR", "WTINT2YR", "WTMEC2YR", "SDMVSTRA", "SDMVPSU"],
    "body_measures": ["SEQN", "BMDSTATS", "BMXWT", "BMXHT", "BMXBMI", "BMXWAIST"],
    "biochemistry": ["SEQN", "WTLAB2YR", "LBXSGL", "LBXSTR", "LBXSCR", "LBXSUA", "LBXSCA",
                     "LBXSATSI", "LBXSGTSI", "LBXSTP", "LBXSNASI"],
    "glycohemoglobin": ["SEQN", "WTLAB2YR", "LBXGH"],
    "cholesterol": ["SEQN", "LBXTC", "LBDTCSI"],
    "smoking": ["SEQN", "SMQ020", "SMD030", "SMQ040"],
    "blood_count": ["SEQN", "LBXWBCSI", "LBXLYPCT", "LBXRBCSI", "LBXHGB", "LBXHCT",
                    "LBXMCVSI", "LBXPLTSI"],
    "physical_activity": ["SEQN", "PAD790Q", "PAD790U", "PAD800", "PAD810Q", "PAD810U",
                          "PAD820", "PAD680"],
}
STRING_COLUMNS = frozenset({"PAD790U", "PAD810U"})

# Column roles used by the feature preparation.
LOG_COLUMNS = ["LBXSCR", "LBXSGL", "LBXSTR", "LBXGH", "LBXSGTSI", "LBXSATSI", "PAD680"]
LAB_COLUMNS = ["LBXSGL", "LBXGH", "LBXTC", "LBXSTR", "LBXSCR", "LBXSUA", "LBXSCA",
               "LBXSATSI", "LBXSGTSI"]
IMPUTE_COLUMNS = ["BMXBMI", "BMXWT", "BMXHT", "BMXWAIST", *LAB_COLUMNS,
                  "LBXWBCSI", "LBXRBCSI", "LBXHGB", "LBXHCT", "LBXPLTSI", "LBXMCVSI",
                  "PAD680", "INDFMPIR"]
# The 21 measurements profiled, correlated and summarised (imputed order differs).
MEASUREMENTS = ["BMXBMI", "BMXWT", "BMXHT", "BMXWAIST", "LBXSGL", "LBXGH", "LBXTC",
                "LBXSTR", "LBXSCR", "LBXSUA", "LBXSCA", "LBXSATSI", "LBXSGTSI",
                "LBXWBCSI", "LBXRBCSI", "LBXHGB", "LBXHCT", "LBXPLTSI", "LBXMCVSI",
                "PAD680", "INDFMPIR"]
SCALED_COLUMNS = ["log_LBXSCR", "log_LBXSGL", "log_LBXSTR", "log_LBXGH", "log_LBXSGTSI",
                  "log_LBXSATSI", "log_PAD680", "WHtR", "total_pa_min_wk", "LBXHGB",
                  "LBXTC", "LBXSUA", "LBXSCA", "LBXWBCSI", "LBXRBCSI", "LBXPLTSI",
                  "LBXMCVSI", "BMXHT", "BMXWT", "BMXWAIST", "BMXBMI"]
MODEL_FEATURES = [*SCALED_COLUMNS, "INDFMPIR", "was_fasting_sample", "sex_encoded",
                  "pa_level_encoded", "smoking_Former Smoker", "smoking_Current Smoker"]
REDUNDANT_COLUMNS = ["LBXHCT"]
CAP_COLUMN = "PAD680"
CAP_QUANTILE = 0.95
MIN_AGE, MAX_AGE = 18.0, 80.0

# Activity questionnaire: non-response codes and unit multipliers (per week).
SENTINEL_CODES = (7777.0, 9999.0, 77777.0, 99999.0)
ACTIVITY_COLUMNS = ["PAD790Q", "PAD800", "PAD810Q", "PAD820"]
MODERATE = ("PAD790Q", "PAD790U", "PAD800")
VIGOROUS = ("PAD810Q", "PAD810U", "PAD820")
UNIT_PER_WEEK = {"D": 7.0, "W": 1.0, "M": 1.0 / 4.33, "Y": 1.0 / 52.0}

# Derived labels.
PA_LOW, PA_MEDIUM, PA_HIGH = "Low (<150m/wk)", "Medium (150-300m/wk)", "High (>300m/wk)"
PA_LEVELS = [PA_LOW, PA_MEDIUM, PA_HIGH]
NEVER, FORMER, CURRENT = "Never Smoker", "Former Smoker", "Current Smoker"
SMOKING_LEVELS = [NEVER, FORMER, CURRENT]
SEX_LABELS = {1.0: "Male", 2.0: "Female"}
# Right-closed age brackets used to stratify the split: (label, lower exclusive, upper inclusive).
AGE_BRACKETS = [("18-34", 17.0, 34.0), ("35-49", 34.0, 49.0), ("50-64", 49.0, 64.0),
                ("65-79", 64.0, 80.0)]

# Clinical profiles: form bounds (inclusive) and label sets.
PROFILE_RANGES = {
    "age": (18, 79), "height": (130, 215), "weight": (35, 200), "waist": (50, 160),
    "glucose": (50, 350), "hba1c": (4, 15), "cholesterol": (80, 400),
    "triglycerides": (30, 700), "creatinine": (0.3, 5), "uric_acid": (1.5, 14),
    "calcium": (7, 13), "alt": (4, 200), "ggt": (4, 300), "wbc": (2, 25),
    "rbc": (2, 7.5), "platelets": (80, 700), "mcv": (60, 120), "hemoglobin": (8, 20),
    "sedentary": (60, 900), "pir": (0, 5),
}
PROFILE_LABELS = {"sex": ["Male", "Female"], "pa_level": PA_LEVELS, "smoking": SMOKING_LEVELS}
PROFILE_FIELDS = ["age", "sex", "height", "weight", "waist", "glucose", "hba1c",
                  "cholesterol", "triglycerides", "creatinine", "uric_acid", "calcium",
                  "alt", "ggt", "wbc", "rbc", "platelets", "mcv", "hemoglobin",
                  "sedentary", "pa_level", "smoking", "pir"]
# The survey column that measures what a form field asks for.
PROFILE_SURVEY_COLUMNS = {
    "age": "RIDAGEYR", "height": "BMXHT", "weight": "BMXWT", "waist": "BMXWAIST", "glucose": "LBXSGL", "hba1c": "LBXGH",
    "cholesterol": "LBXTC", "triglycerides": "LBXSTR", "creatinine": "LBXSCR", "uric_acid": "LBXSUA", "calcium": "LBXSCA",
    "alt": "LBXSATSI", "ggt": "LBXSGTSI", "wbc": "LBXWBCSI", "rbc": "LBXRBCSI", "platelets": "LBXPLTSI", "mcv": "LBXMCVSI",
    "hemoglobin": "LBXHGB", "sedentary": "PAD680", "pir": "INDFMPIR",
}
# The clinical value behind a scaled model feature: a column, or a ratio of two.
CLINICAL_VALUES = {"log_LBXGH": "LBXGH", "WHtR": "WHtR", "LBXMCVSI": "LBXMCVSI", "log_LBXSCR": "LBXSCR"}
# Scoring constants of the profile form: fixed sedentary cap and activity minutes per level.
PROFILE_SEDENTARY_CAP = 720.0
PROFILE_ACTIVITY_MINUTES = {PA_LOW: 60.0, PA_MEDIUM: 210.0, PA_HIGH: 450.0}

# Gap categories and clinical rule thresholds.
GAP_BAND = 2.5
WHTR_RISK, WHTR_OPTIMAL = 0.55, 0.50
HBA1C_RISK, HBA1C_OPTIMAL = 5.7, 5.4
SEDENTARY_RISK = 540.0
RISK_FLAGS = ["waist_to_height", "hba1c", "tobacco", "sedentary"]
PROTECTIVE_FLAGS = ["high_activity", "optimal_waist_to_height", "optimal_hba1c", "never_smoker"]
NO_FLAGS = "no_flags"

# Model names in tie-break order.
MODEL_ORDER = ["ols", "ridge", "random_forest", "boosted_trees"]
