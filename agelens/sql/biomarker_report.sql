-- Column profile of the cohort measurements with the log-transform flag.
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
long AS (
  SELECT 'RIDAGEYR' AS "column", CAST(RIDAGEYR AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'BMXBMI' AS "column", CAST(BMXBMI AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'BMXWT' AS "column", CAST(BMXWT AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'BMXHT' AS "column", CAST(BMXHT AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'BMXWAIST' AS "column", CAST(BMXWAIST AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXSGL' AS "column", CAST(LBXSGL AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXGH' AS "column", CAST(LBXGH AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXTC' AS "column", CAST(LBXTC AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXSTR' AS "column", CAST(LBXSTR AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXSCR' AS "column", CAST(LBXSCR AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXSUA' AS "column", CAST(LBXSUA AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXSCA' AS "column", CAST(LBXSCA AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXSATSI' AS "column", CAST(LBXSATSI AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXSGTSI' AS "column", CAST(LBXSGTSI AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXWBCSI' AS "column", CAST(LBXWBCSI AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXRBCSI' AS "column", CAST(LBXRBCSI AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXHGB' AS "column", CAST(LBXHGB AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXHCT' AS "column", CAST(LBXHCT AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXPLTSI' AS "column", CAST(LBXPLTSI AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'LBXMCVSI' AS "column", CAST(LBXMCVSI AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'PAD680' AS "column", CAST(PAD680 AS DOUBLE) AS value FROM cohort
  UNION ALL SELECT 'INDFMPIR' AS "column", CAST(INDFMPIR AS DOUBLE) AS value FROM cohort),
m AS (SELECT "column", count(*) AS rows, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
        stddev_samp(value) AS std, min(value) AS min, max(value) AS max, var_pop(value) AS m2 FROM long GROUP BY "column"),
s AS (SELECT l."column", avg(power(l.value - m.mean, 3)) AS m3 FROM long l JOIN m USING ("column") WHERE l.value IS NOT NULL GROUP BY l."column"),
d AS (SELECT "column", CAST(n AS BIGINT) AS n, 100.0 * (rows - n) / rows AS missing_pct, mean, median, std, min, max,
        CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skew
      FROM m LEFT JOIN s USING ("column"))
SELECT *, CASE WHEN abs(skew) > 3 THEN 'Log-transform' ELSE '' END AS flag FROM d
