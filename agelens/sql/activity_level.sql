-- Activity level from weekly minutes.
WITH t AS (SELECT SEQN, (CASE WHEN (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) <= 0 OR (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END) * (CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END) * (CASE PAD790U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END) + 2 * (CASE WHEN (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) <= 0 OR (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) <= 0 THEN 0.0 ELSE (CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END) * (CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END) * (CASE PAD810U WHEN 'D' THEN 7.0 WHEN 'W' THEN 1.0 WHEN 'M' THEN 1.0 / 4.33 WHEN 'Y' THEN 1.0 / 52.0 ELSE 0.0 END) END) AS m FROM physical_activity)
SELECT SEQN, m AS total_pa_min_wk, CASE WHEN m < 150 THEN 'Low (<150m/wk)' WHEN m <= 300 THEN 'Medium (150-300m/wk)' ELSE 'High (>300m/wk)' END AS pa_level FROM t
