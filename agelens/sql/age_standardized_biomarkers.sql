-- Biomarker means per smoking status, sex and activity level, as they are and at the cohort's age mix.
WITH cohort AS (
  SELECT d.*, b.* EXCLUDE (SEQN), bc.* EXCLUDE (SEQN), g.* EXCLUDE (SEQN, WTLAB2YR), c.* EXCLUDE (SEQN),
         s.* EXCLUDE (SEQN), bl.* EXCLUDE (SEQN), pa.* EXCLUDE (SEQN),
         CASE WHEN RIDAGEYR > 17 AND RIDAGEYR <= 34 THEN '18-34' WHEN RIDAGEYR > 34 AND RIDAGEYR <= 49 THEN '35-49'
              WHEN RIDAGEYR > 49 AND RIDAGEYR <= 64 THEN '50-64' WHEN RIDAGEYR > 64 AND RIDAGEYR <= 80 THEN '65-79' END AS age_bracket
  FROM demographics d
  JOIN body_measures b ON b.SEQN = d.SEQN
  JOIN biochemistry bc ON bc.SEQN = d.SEQN
  JOIN glycohemoglobin g ON g.SEQN = d.SEQN
  JOIN cholesterol c ON c.SEQN = d.SEQN
  JOIN smoking s ON s.SEQN = d.SEQN
  JOIN blood_count bl ON bl.SEQN = d.SEQN
  JOIN physical_activity pa ON pa.SEQN = d.SEQN
),
answers AS (
  SELECT *, CASE WHEN PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE coalesce(PAD790Q, 0.0) END AS moderate_times,
         CASE WHEN PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE coalesce(PAD800, 0.0) END AS moderate_minutes,
         CASE WHEN PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE coalesce(PAD810Q, 0.0) END AS vigorous_times,
         CASE WHEN PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE coalesce(PAD820, 0.0) END AS vigorous_minutes,
         CASE PAD790U WHEN 'D' THEN 7.0::DOUBLE WHEN 'W' THEN 1.0 WHEN 'M' THEN 1 / 4.33::DOUBLE WHEN 'Y' THEN 1 / 52.0::DOUBLE ELSE 0.0 END AS moderate_unit,
         CASE PAD810U WHEN 'D' THEN 7.0::DOUBLE WHEN 'W' THEN 1.0 WHEN 'M' THEN 1 / 4.33::DOUBLE WHEN 'Y' THEN 1 / 52.0::DOUBLE ELSE 0.0 END AS vigorous_unit
  FROM cohort WHERE age_bracket IS NOT NULL
),
active AS (
  SELECT *, CASE WHEN moderate_times > 0 AND moderate_minutes > 0 THEN moderate_times * moderate_minutes * moderate_unit ELSE 0 END
            + 2 * CASE WHEN vigorous_times > 0 AND vigorous_minutes > 0 THEN vigorous_times * vigorous_minutes * vigorous_unit ELSE 0 END AS minutes
  FROM answers
),
grouped AS (
  SELECT *, CASE WHEN SMQ020 = 2 THEN 'Never Smoker' WHEN SMQ020 = 1 AND SMQ040 = 3 THEN 'Former Smoker' WHEN SMQ020 = 1 THEN 'Current Smoker' END AS smoking_status,
         CASE RIAGENDR WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS sex_label,
         CASE WHEN minutes < 150 THEN 'Low (<150m/wk)' WHEN minutes <= 300 THEN 'Medium (150-300m/wk)' ELSE 'High (>300m/wk)' END AS pa_level
  FROM active
),
shares AS (SELECT age_bracket, count(*) / (SELECT count(*) FROM grouped) AS share FROM grouped GROUP BY age_bracket),
y AS (
  UNPIVOT (SELECT age_bracket, smoking_status, sex_label, pa_level, BMXBMI, BMXWT, BMXHT, BMXWAIST, LBXSGL, LBXGH, LBXTC, LBXSTR, LBXSCR, LBXSUA, LBXSCA, LBXSATSI, LBXSGTSI,
            LBXWBCSI, LBXRBCSI, LBXHGB, LBXHCT, LBXPLTSI, LBXMCVSI, PAD680, INDFMPIR FROM grouped)
  ON BMXBMI, BMXWT, BMXHT, BMXWAIST, LBXSGL, LBXGH, LBXTC, LBXSTR, LBXSCR, LBXSUA, LBXSCA, LBXSATSI, LBXSGTSI,
            LBXWBCSI, LBXRBCSI, LBXHGB, LBXHCT, LBXPLTSI, LBXMCVSI, PAD680, INDFMPIR INTO NAME "column" VALUE y
),
levels AS (
  SELECT 'smoking_status' AS dimension, smoking_status AS level, age_bracket, "column", y FROM y
  UNION ALL SELECT 'sex_label', sex_label, age_bracket, "column", y FROM y
  UNION ALL SELECT 'pa_level', pa_level, age_bracket, "column", y FROM y
),
means AS (
  SELECT dimension, level, "column", age_bracket, count(*) AS n, avg(y) AS mean FROM levels WHERE level IS NOT NULL GROUP BY ALL
)
SELECT dimension, level, "column", CAST(sum(n) AS BIGINT) AS n, sum(n * mean) / sum(n) AS crude_mean,
       CASE WHEN count(*) = (SELECT count(*) FROM shares) THEN sum(share * mean) END AS adjusted_mean
FROM means JOIN shares USING (age_bracket) GROUP BY dimension, level, "column"
