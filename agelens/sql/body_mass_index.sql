-- Body mass index and waist-to-height ratio per profile.
WITH latest AS (SELECT * FROM profile_submissions QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY received_at DESC, submitted_at DESC, clinic_id ASC NULLS FIRST, age ASC NULLS FIRST, sex ASC NULLS FIRST, height ASC NULLS FIRST, weight ASC NULLS FIRST, waist ASC NULLS FIRST, glucose ASC NULLS FIRST, hba1c ASC NULLS FIRST, cholesterol ASC NULLS FIRST, triglycerides ASC NULLS FIRST, creatinine ASC NULLS FIRST, uric_acid ASC NULLS FIRST, calcium ASC NULLS FIRST, alt ASC NULLS FIRST, ggt ASC NULLS FIRST, wbc ASC NULLS FIRST, rbc ASC NULLS FIRST, platelets ASC NULLS FIRST, mcv ASC NULLS FIRST, hemoglobin ASC NULLS FIRST, sedentary ASC NULLS FIRST, pa_level ASC NULLS FIRST, smoking ASC NULLS FIRST, pir ASC NULLS FIRST) = 1)
SELECT profile_id, weight / nullif(power(height / 100.0, 2), 0) AS bmi, waist / nullif(height, 0) AS whtr FROM latest
