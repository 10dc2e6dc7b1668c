-- Each measurement of a valid profile among adults of the same sex and age bracket.
WITH latest AS (SELECT * FROM profile_submissions QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY received_at DESC, submitted_at DESC, clinic_id ASC NULLS FIRST, age ASC NULLS FIRST, sex ASC NULLS FIRST, height ASC NULLS FIRST, weight ASC NULLS FIRST, waist ASC NULLS FIRST, glucose ASC NULLS FIRST, hba1c ASC NULLS FIRST, cholesterol ASC NULLS FIRST, triglycerides ASC NULLS FIRST, creatinine ASC NULLS FIRST, uric_acid ASC NULLS FIRST, calcium ASC NULLS FIRST, alt ASC NULLS FIRST, ggt ASC NULLS FIRST, wbc ASC NULLS FIRST, rbc ASC NULLS FIRST, platelets ASC NULLS FIRST, mcv ASC NULLS FIRST, hemoglobin ASC NULLS FIRST, sedentary ASC NULLS FIRST, pa_level ASC NULLS FIRST, smoking ASC NULLS FIRST, pir ASC NULLS FIRST) = 1),
v AS (SELECT profile_id, unnest(list_filter([CASE WHEN age IS NULL OR NOT (age BETWEEN 18 AND 79) THEN 'age' END, CASE WHEN sex IS NULL OR sex NOT IN ('Male', 'Female') THEN 'sex' END, CASE WHEN height IS NULL OR NOT (height BETWEEN 130 AND 215) THEN 'height' END, CASE WHEN weight IS NULL OR NOT (weight BETWEEN 35 AND 200) THEN 'weight' END, CASE WHEN waist IS NULL OR NOT (waist BETWEEN 50 AND 160) THEN 'waist' END, CASE WHEN glucose IS NULL OR NOT (glucose BETWEEN 50 AND 350) THEN 'glucose' END, CASE WHEN hba1c IS NULL OR NOT (hba1c BETWEEN 4 AND 15) THEN 'hba1c' END, CASE WHEN cholesterol IS NULL OR NOT (cholesterol BETWEEN 80 AND 400) THEN 'cholesterol' END, CASE WHEN triglycerides IS NULL OR NOT (triglycerides BETWEEN 30 AND 700) THEN 'triglycerides' END, CASE WHEN creatinine IS NULL OR NOT (creatinine BETWEEN 0.3 AND 5) THEN 'creatinine' END, CASE WHEN uric_acid IS NULL OR NOT (uric_acid BETWEEN 1.5 AND 14) THEN 'uric_acid' END, CASE WHEN calcium IS NULL OR NOT (calcium BETWEEN 7 AND 13) THEN 'calcium' END, CASE WHEN alt IS NULL OR NOT (alt BETWEEN 4 AND 200) THEN 'alt' END, CASE WHEN ggt IS NULL OR NOT (ggt BETWEEN 4 AND 300) THEN 'ggt' END, CASE WHEN wbc IS NULL OR NOT (wbc BETWEEN 2 AND 25) THEN 'wbc' END, CASE WHEN rbc IS NULL OR NOT (rbc BETWEEN 2 AND 7.5) THEN 'rbc' END, CASE WHEN platelets IS NULL OR NOT (platelets BETWEEN 80 AND 700) THEN 'platelets' END, CASE WHEN mcv IS NULL OR NOT (mcv BETWEEN 60 AND 120) THEN 'mcv' END, CASE WHEN hemoglobin IS NULL OR NOT (hemoglobin BETWEEN 8 AND 20) THEN 'hemoglobin' END, CASE WHEN sedentary IS NULL OR NOT (sedentary BETWEEN 60 AND 900) THEN 'sedentary' END, CASE WHEN pa_level IS NULL OR pa_level NOT IN ('Low (<150m/wk)', 'Medium (150-300m/wk)', 'High (>300m/wk)') THEN 'pa_level' END, CASE WHEN smoking IS NULL OR smoking NOT IN ('Never Smoker', 'Former Smoker', 'Current Smoker') THEN 'smoking' END, CASE WHEN pir IS NULL OR NOT (pir BETWEEN 0 AND 5) THEN 'pir' END], lambda x: x IS NOT NULL)) AS field FROM latest),
cohort AS (
  SELECT d.*, b.* EXCLUDE (SEQN), bc.* EXCLUDE (SEQN), g.* EXCLUDE (SEQN, WTLAB2YR), c.* EXCLUDE (SEQN),
         s.* EXCLUDE (SEQN), bl.* EXCLUDE (SEQN), pa.* EXCLUDE (SEQN),
         CASE WHEN PAD680 NOT IN (7777, 9999) THEN PAD680 END AS sedentary,
         CASE RIAGENDR WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS sex,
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
  WHERE RIDAGEYR < 80
),
asked AS (
  UNPIVOT (
    SELECT profile_id, sex, CASE WHEN age > 17 AND age <= 34 THEN '18-34' WHEN age > 34 AND age <= 49 THEN '35-49'
              WHEN age > 49 AND age <= 64 THEN '50-64' WHEN age > 64 AND age <= 80 THEN '65-79' END AS age_bracket,
         height::DOUBLE AS height, weight::DOUBLE AS weight, waist::DOUBLE AS waist, glucose::DOUBLE AS glucose,
         hba1c::DOUBLE AS hba1c, cholesterol::DOUBLE AS cholesterol, triglycerides::DOUBLE AS triglycerides,
         creatinine::DOUBLE AS creatinine, uric_acid::DOUBLE AS uric_acid, calcium::DOUBLE AS calcium,
         alt::DOUBLE AS alt, ggt::DOUBLE AS ggt, wbc::DOUBLE AS wbc, rbc::DOUBLE AS rbc, platelets::DOUBLE AS platelets,
         mcv::DOUBLE AS mcv, hemoglobin::DOUBLE AS hemoglobin, sedentary::DOUBLE AS sedentary, pir::DOUBLE AS pir
    FROM latest WHERE profile_id NOT IN (SELECT profile_id FROM v))
  ON height, weight, waist, glucose, hba1c, cholesterol, triglycerides, creatinine, uric_acid, calcium, alt, ggt,
     wbc, rbc, platelets, mcv, hemoglobin, sedentary, pir
  INTO NAME field VALUE value
),
peers AS (
  UNPIVOT (
    SELECT sex, age_bracket, BMXHT AS height, BMXWT AS weight, BMXWAIST AS waist, LBXSGL AS glucose, LBXGH AS hba1c, LBXTC AS cholesterol,
         LBXSTR AS triglycerides, LBXSCR AS creatinine, LBXSUA AS uric_acid, LBXSCA AS calcium, LBXSATSI AS alt,
         LBXSGTSI AS ggt, LBXWBCSI AS wbc, LBXRBCSI AS rbc, LBXPLTSI AS platelets, LBXMCVSI AS mcv, LBXHGB AS hemoglobin,
         sedentary AS sedentary, INDFMPIR AS pir
    FROM cohort)
  ON height, weight, waist, glucose, hba1c, cholesterol, triglycerides, creatinine, uric_acid, calcium, alt, ggt,
     wbc, rbc, platelets, mcv, hemoglobin, sedentary, pir
  INTO NAME field VALUE peer
),
counted AS (SELECT sex, age_bracket, field, peer, count(*) AS n FROM peers GROUP BY ALL),
places AS (
  SELECT a.sex, a.age_bracket, a.field, a.value, coalesce(sum(n), 0) AS peers,
         100.0 * sum(CASE WHEN peer < a.value THEN n WHEN peer = a.value THEN n / 2.0 ELSE 0 END) / sum(n) AS percentile
  FROM (SELECT DISTINCT sex, age_bracket, field, value FROM asked) a
  LEFT JOIN counted c ON c.sex = a.sex AND c.age_bracket = a.age_bracket AND c.field = a.field
  GROUP BY ALL
)
SELECT profile_id, field, value, CAST(peers AS BIGINT) AS peers, percentile FROM asked JOIN places USING (sex, age_bracket, field, value)
