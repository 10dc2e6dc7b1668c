-- Column profile of the biochemistry measurements.
WITH long AS (
  SELECT 'LBXSGL' AS "column", CAST(LBXSGL AS DOUBLE) AS value FROM biochemistry
  UNION ALL SELECT 'LBXSTR' AS "column", CAST(LBXSTR AS DOUBLE) AS value FROM biochemistry
  UNION ALL SELECT 'LBXSCR' AS "column", CAST(LBXSCR AS DOUBLE) AS value FROM biochemistry
  UNION ALL SELECT 'LBXSUA' AS "column", CAST(LBXSUA AS DOUBLE) AS value FROM biochemistry
  UNION ALL SELECT 'LBXSCA' AS "column", CAST(LBXSCA AS DOUBLE) AS value FROM biochemistry
  UNION ALL SELECT 'LBXSATSI' AS "column", CAST(LBXSATSI AS DOUBLE) AS value FROM biochemistry
  UNION ALL SELECT 'LBXSGTSI' AS "column", CAST(LBXSGTSI AS DOUBLE) AS value FROM biochemistry
  UNION ALL SELECT 'LBXSTP' AS "column", CAST(LBXSTP AS DOUBLE) AS value FROM biochemistry
  UNION ALL SELECT 'LBXSNASI' AS "column", CAST(LBXSNASI AS DOUBLE) AS value FROM biochemistry),
m AS (SELECT "column", count(*) AS rows, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
        stddev_samp(value) AS std, min(value) AS min, max(value) AS max, var_pop(value) AS m2 FROM long GROUP BY "column"),
s AS (SELECT l."column", avg(power(l.value - m.mean, 3)) AS m3 FROM long l JOIN m USING ("column") WHERE l.value IS NOT NULL GROUP BY l."column"),
d AS (SELECT "column", CAST(n AS BIGINT) AS n, 100.0 * (rows - n) / rows AS missing_pct, mean, median, std, min, max,
        CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skew
      FROM m LEFT JOIN s USING ("column"))
SELECT * FROM d
