-- Largest gap between the distribution of a clinic's values and the adult cohort's, per field.
WITH latest AS (SELECT * FROM profile_submissions QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY received_at DESC, submitted_at DESC, clinic_id ASC NULLS FIRST, age ASC NULLS FIRST, sex ASC NULLS FIRST, height ASC NULLS FIRST, weight ASC NULLS FIRST, waist ASC NULLS FIRST, glucose ASC NULLS FIRST, hba1c ASC NULLS FIRST, cholesterol ASC NULLS FIRST, triglycerides ASC NULLS FIRST, creatinine ASC NULLS FIRST, uric_acid ASC NULLS FIRST, calcium ASC NULLS FIRST, alt ASC NULLS FIRST, ggt ASC NULLS FIRST, wbc ASC NULLS FIRST, rbc ASC NULLS FIRST, platelets ASC NULLS FIRST, mcv ASC NULLS FIRST, hemoglobin ASC NULLS FIRST, sedentary ASC NULLS FIRST, pa_level ASC NULLS FIRST, smoking ASC NULLS FIRST, pir ASC NULLS FIRST) = 1),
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
own AS (
  UNPIVOT (
    SELECT clinic_id, age::DOUBLE AS age, height::DOUBLE AS height, weight::DOUBLE AS weight, waist::DOUBLE AS waist,
         glucose::DOUBLE AS glucose, hba1c::DOUBLE AS hba1c, cholesterol::DOUBLE AS cholesterol,
         triglycerides::DOUBLE AS triglycerides, creatinine::DOUBLE AS creatinine, uric_acid::DOUBLE AS uric_acid,
         calcium::DOUBLE AS calcium, alt::DOUBLE AS alt, ggt::DOUBLE AS ggt, wbc::DOUBLE AS wbc, rbc::DOUBLE AS rbc,
         platelets::DOUBLE AS platelets, mcv::DOUBLE AS mcv, hemoglobin::DOUBLE AS hemoglobin,
         sedentary::DOUBLE AS sedentary, pir::DOUBLE AS pir
    FROM latest)
  ON age, height, weight, waist, glucose, hba1c, cholesterol, triglycerides, creatinine, uric_acid, calcium, alt,
     ggt, wbc, rbc, platelets, mcv, hemoglobin, sedentary, pir
  INTO NAME field VALUE x
),
peers AS (
  UNPIVOT (
    SELECT RIDAGEYR AS age, BMXHT AS height, BMXWT AS weight, BMXWAIST AS waist, LBXSGL AS glucose, LBXGH AS hba1c,
         LBXTC AS cholesterol, LBXSTR AS triglycerides, LBXSCR AS creatinine, LBXSUA AS uric_acid, LBXSCA AS calcium,
         LBXSATSI AS alt, LBXSGTSI AS ggt, LBXWBCSI AS wbc, LBXRBCSI AS rbc, LBXPLTSI AS platelets, LBXMCVSI AS mcv,
         LBXHGB AS hemoglobin, sedentary AS sedentary, INDFMPIR AS pir
    FROM cohort)
  ON age, height, weight, waist, glucose, hba1c, cholesterol, triglycerides, creatinine, uric_acid, calcium, alt,
     ggt, wbc, rbc, platelets, mcv, hemoglobin, sedentary, pir
  INTO NAME field VALUE x
),
-- Both step functions, at every number where the cohort's or any clinic's can jump.
steps AS (SELECT field, x, sum(sum(k)) OVER (PARTITION BY field ORDER BY x) / nullif(sum(sum(k)) OVER (PARTITION BY field), 0) AS share
          FROM (SELECT field, x, 1 AS k FROM peers UNION ALL SELECT field, x, 0 FROM own) GROUP BY field, x),
clinics AS (SELECT clinic_id, field, count(*) AS n FROM own GROUP BY ALL),
counts AS (SELECT clinic_id, field, x, count(*) AS k FROM own GROUP BY ALL),
gaps AS (
  SELECT c.clinic_id, c.field, c.n, abs(coalesce(sum(k.k) OVER (PARTITION BY c.clinic_id, c.field ORDER BY s.x), 0) / c.n - s.share) AS gap
  FROM clinics c JOIN steps s ON s.field = c.field
  LEFT JOIN counts k ON k.clinic_id = c.clinic_id AND k.field = c.field AND k.x = s.x
)
SELECT clinic_id, field, n, max(gap) AS shift FROM gaps GROUP BY clinic_id, field, n
