-- Bias-corrected skew and log-transform flag per measurement.
WITH long AS (
  SELECT 'LBXSGL' AS "column", LBXSGL AS value FROM biochemistry
  UNION ALL SELECT 'LBXSTR' AS "column", LBXSTR AS value FROM biochemistry
  UNION ALL SELECT 'LBXSCR' AS "column", LBXSCR AS value FROM biochemistry
  UNION ALL SELECT 'LBXSUA' AS "column", LBXSUA AS value FROM biochemistry
  UNION ALL SELECT 'LBXSCA' AS "column", LBXSCA AS value FROM biochemistry
  UNION ALL SELECT 'LBXSATSI' AS "column", LBXSATSI AS value FROM biochemistry
  UNION ALL SELECT 'LBXSGTSI' AS "column", LBXSGTSI AS value FROM biochemistry
  UNION ALL SELECT 'LBXGH' AS "column", LBXGH AS value FROM glycohemoglobin
  UNION ALL SELECT 'BMXBMI' AS "column", BMXBMI AS value FROM body_measures
  UNION ALL SELECT 'BMXWT' AS "column", BMXWT AS value FROM body_measures
  UNION ALL SELECT 'BMXHT' AS "column", BMXHT AS value FROM body_measures
  UNION ALL SELECT 'BMXWAIST' AS "column", BMXWAIST AS value FROM body_measures
  UNION ALL SELECT 'PAD680' AS "column", PAD680 AS value FROM physical_activity),
m AS (SELECT "column", count(value) AS n, avg(value) AS mean, var_pop(value) AS m2 FROM long GROUP BY "column"),
s AS (SELECT l."column", avg(power(l.value - m.mean, 3)) AS m3 FROM long l JOIN m USING ("column") WHERE l.value IS NOT NULL GROUP BY l."column"),
d AS (SELECT "column", CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skew
      FROM m LEFT JOIN s USING ("column"))
SELECT "column", skew, CASE WHEN abs(skew) > 3 THEN 'Log-transform' ELSE '' END AS flag FROM d
