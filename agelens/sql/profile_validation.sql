-- Violated fields of the latest version of each profile.
WITH latest AS (SELECT * FROM profile_submissions QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY received_at DESC, submitted_at DESC, clinic_id ASC NULLS FIRST, age ASC NULLS FIRST, sex ASC NULLS FIRST, height ASC NULLS FIRST, weight ASC NULLS FIRST, waist ASC NULLS FIRST, glucose ASC NULLS FIRST, hba1c ASC NULLS FIRST, cholesterol ASC NULLS FIRST, triglycerides ASC NULLS FIRST, creatinine ASC NULLS FIRST, uric_acid ASC NULLS FIRST, calcium ASC NULLS FIRST, alt ASC NULLS FIRST, ggt ASC NULLS FIRST, wbc ASC NULLS FIRST, rbc ASC NULLS FIRST, platelets ASC NULLS FIRST, mcv ASC NULLS FIRST, hemoglobin ASC NULLS FIRST, sedentary ASC NULLS FIRST, pa_level ASC NULLS FIRST, smoking ASC NULLS FIRST, pir ASC NULLS FIRST) = 1),
v AS (SELECT profile_id, unnest(list_filter([CASE WHEN age IS NULL OR NOT (age BETWEEN 18 AND 79) THEN 'age' END, CASE WHEN sex IS NULL OR sex NOT IN ('Male', 'Female') THEN 'sex' END, CASE WHEN height IS NULL OR NOT (height BETWEEN 130 AND 215) THEN 'height' END, CASE WHEN weight IS NULL OR NOT (weight BETWEEN 35 AND 200) THEN 'weight' END, CASE WHEN waist IS NULL OR NOT (waist BETWEEN 50 AND 160) THEN 'waist' END, CASE WHEN glucose IS NULL OR NOT (glucose BETWEEN 50 AND 350) THEN 'glucose' END, CASE WHEN hba1c IS NULL OR NOT (hba1c BETWEEN 4 AND 15) THEN 'hba1c' END, CASE WHEN cholesterol IS NULL OR NOT (cholesterol BETWEEN 80 AND 400) THEN 'cholesterol' END, CASE WHEN triglycerides IS NULL OR NOT (triglycerides BETWEEN 30 AND 700) THEN 'triglycerides' END, CASE WHEN creatinine IS NULL OR NOT (creatinine BETWEEN 0.3 AND 5) THEN 'creatinine' END, CASE WHEN uric_acid IS NULL OR NOT (uric_acid BETWEEN 1.5 AND 14) THEN 'uric_acid' END, CASE WHEN calcium IS NULL OR NOT (calcium BETWEEN 7 AND 13) THEN 'calcium' END, CASE WHEN alt IS NULL OR NOT (alt BETWEEN 4 AND 200) THEN 'alt' END, CASE WHEN ggt IS NULL OR NOT (ggt BETWEEN 4 AND 300) THEN 'ggt' END, CASE WHEN wbc IS NULL OR NOT (wbc BETWEEN 2 AND 25) THEN 'wbc' END, CASE WHEN rbc IS NULL OR NOT (rbc BETWEEN 2 AND 7.5) THEN 'rbc' END, CASE WHEN platelets IS NULL OR NOT (platelets BETWEEN 80 AND 700) THEN 'platelets' END, CASE WHEN mcv IS NULL OR NOT (mcv BETWEEN 60 AND 120) THEN 'mcv' END, CASE WHEN hemoglobin IS NULL OR NOT (hemoglobin BETWEEN 8 AND 20) THEN 'hemoglobin' END, CASE WHEN sedentary IS NULL OR NOT (sedentary BETWEEN 60 AND 900) THEN 'sedentary' END, CASE WHEN pa_level IS NULL OR pa_level NOT IN ('Low (<150m/wk)', 'Medium (150-300m/wk)', 'High (>300m/wk)') THEN 'pa_level' END, CASE WHEN smoking IS NULL OR smoking NOT IN ('Never Smoker', 'Former Smoker', 'Current Smoker') THEN 'smoking' END, CASE WHEN pir IS NULL OR NOT (pir BETWEEN 0 AND 5) THEN 'pir' END], lambda x: x IS NOT NULL)) AS field FROM latest)
SELECT profile_id, field FROM v
