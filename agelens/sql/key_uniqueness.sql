-- Row counts per table and key repetition.
WITH t AS (
  SELECT 'demographics' AS table_name, SEQN FROM demographics UNION ALL SELECT 'body_measures', SEQN FROM body_measures
  UNION ALL SELECT 'biochemistry', SEQN FROM biochemistry UNION ALL SELECT 'glycohemoglobin', SEQN FROM glycohemoglobin
  UNION ALL SELECT 'cholesterol', SEQN FROM cholesterol UNION ALL SELECT 'smoking', SEQN FROM smoking
  UNION ALL SELECT 'blood_count', SEQN FROM blood_count UNION ALL SELECT 'physical_activity', SEQN FROM physical_activity
  UNION ALL SELECT 'cohort', SEQN FROM (WITH cohort AS (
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
) SELECT SEQN FROM cohort)),
k AS (SELECT table_name, SEQN, count(*) AS n FROM t GROUP BY ALL)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(SEQN) AS BIGINT) AS distinct_keys,
  CAST(count_if(SEQN IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys, CAST(coalesce(sum(n) FILTER (WHERE SEQN IS NULL), 0) AS BIGINT) AS null_keys,
  count_if(SEQN IS NOT NULL AND n > 1) > 0 OR coalesce(sum(n) FILTER (WHERE SEQN IS NULL), 0) > 0 AS warn FROM k GROUP BY table_name
