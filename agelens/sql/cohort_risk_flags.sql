-- How often each rule fires over adult cohort rows.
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
a AS (SELECT *, CASE WHEN BMXHT = 0 THEN NULL ELSE BMXWAIST / BMXHT END AS whtr,
        CASE WHEN PAD680 IN (7777, 9999) THEN NULL ELSE PAD680 END AS sed, CASE WHEN SMQ020 = 2 THEN 'Never Smoker' WHEN SMQ040 IN (1, 2) THEN 'Current Smoker' WHEN SMQ040 = 3 THEN 'Former Smoker' ELSE 'Never Smoker' END AS status, CASE WHEN ((CASE WHEN (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) <= 0 OR (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) * (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) * (CASE PAD790U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END) + 2 * (CASE WHEN (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) <= 0 OR (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) * (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) * (CASE PAD810U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END)) < 150 THEN 'Low (<150m/wk)' WHEN ((CASE WHEN (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) <= 0 OR (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) * (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) * (CASE PAD790U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END) + 2 * (CASE WHEN (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) <= 0 OR (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) * (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) * (CASE PAD810U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END)) <= 300 THEN 'Medium (150-300m/wk)' ELSE 'High (>300m/wk)' END AS pa FROM cohort WHERE RIDAGEYR < 80),
b AS (SELECT coalesce(whtr > 0.55, false) AS r1, coalesce(LBXGH >= 5.7, false) AS r2, status IN ('Current Smoker', 'Former Smoker') AS r3,
        coalesce(sed > 540, false) AS r4, pa = 'High (>300m/wk)' AS p1, coalesce(whtr <= 0.50, false) AS p2,
        coalesce(LBXGH < 5.4, false) AS p3, status = 'Never Smoker' AS p4 FROM a),
t AS (SELECT count(*) AS n, count_if(r1) AS r1, count_if(r2) AS r2, count_if(r3) AS r3, count_if(r4) AS r4,
        count_if(NOT (r1 OR r2 OR r3 OR r4)) AS r0, count_if(p1) AS p1, count_if(p2) AS p2, count_if(p3) AS p3, count_if(p4) AS p4 FROM b)
SELECT kind, flag, CAST(rows AS BIGINT) AS rows, coalesce(rows / nullif(n, 0), 0.0) AS share FROM t,
  (VALUES ('risk', 'waist_to_height', 1), ('risk', 'hba1c', 2), ('risk', 'tobacco', 3), ('risk', 'sedentary', 4), ('risk', 'no_flags', 0),
          ('protective', 'high_activity', 5), ('protective', 'optimal_waist_to_height', 6), ('protective', 'optimal_hba1c', 7),
          ('protective', 'never_smoker', 8)) v(kind, flag, i),
  LATERAL (SELECT [r0, r1, r2, r3, r4, p1, p2, p3, p4][i + 1] AS rows)
