-- Rows per derived label and raw unit code, most frequent first.
WITH cohort AS (
  SELECT d.*, b.* EXCLUDE (SEQN), bc.* EXCLUDE (SEQN), g.* EXCLUDE (SEQN, WTLAB2YR), c.* EXCLUDE (SEQN),
         s.* EXCLUDE (SEQN), bl.* EXCLUDE (SEQN), pa.* EXCLUDE (SEQN)
  FROM demographics d
  JOIN body_measures b ON b.SEQN = d.SEQN
  JOIN biochemistry bc ON bc.SEQN = d.SEQN
  JOIN glycohemoglobin g ON g.SEQN = d.SEQN
  JOIN cholesterol c ON c.SEQN = d.SEQN
  JOIN smoking s ON s.SEQN = d.SEQN
  JOIN blood_count bl ON bl.SEQN = d.SEQN
  JOIN physical_activity pa ON pa.SEQN = d.SEQN
),
v AS (SELECT 'pa_level' AS dimension, CASE WHEN ((CASE WHEN (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) <= 0 OR (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) * (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) * (CASE PAD790U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END) + 2 * (CASE WHEN (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) <= 0 OR (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) * (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) * (CASE PAD810U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END)) < 150 THEN 'Low (<150m/wk)' WHEN ((CASE WHEN (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) <= 0 OR (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) * (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) * (CASE PAD790U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END) + 2 * (CASE WHEN (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) <= 0 OR (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) * (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) * (CASE PAD810U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END)) <= 300 THEN 'Medium (150-300m/wk)' ELSE 'High (>300m/wk)' END AS value FROM cohort
  UNION ALL SELECT 'smoking_status', CASE WHEN SMQ020 = 2 THEN 'Never Smoker' WHEN SMQ040 IN (1, 2) THEN 'Current Smoker' WHEN SMQ040 = 3 THEN 'Former Smoker' ELSE 'Never Smoker' END FROM cohort
  UNION ALL SELECT 'sex_label', CASE RIAGENDR WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END FROM cohort
  UNION ALL SELECT 'PAD790U', PAD790U FROM cohort
  UNION ALL SELECT 'PAD810U', PAD810U FROM cohort),
n AS (SELECT dimension, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT dimension, value, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value ASC) AS INTEGER) AS rank FROM n
