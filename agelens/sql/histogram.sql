-- Ages in 40 shared equal-width bins per sex.
WITH r AS (SELECT RIAGENDR AS g, RIDAGEYR AS x FROM demographics WHERE RIDAGEYR IS NOT NULL AND RIAGENDR IN (1, 2)),
e AS (SELECT min(x) AS lo, max(x) AS hi FROM r),
b AS (SELECT g, CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 40.0)), 39) END AS bin FROM r, e),
grid AS (SELECT v.g, t.bin FROM (VALUES (1.0), (2.0)) v(g), range(40) t(bin))
SELECT grid.g AS RIAGENDR, CAST(grid.bin AS INTEGER) AS bin, lo + grid.bin * (hi - lo) / 40.0 AS lower,
       lo + (grid.bin + 1) * (hi - lo) / 40.0 AS upper, CAST(count(b.bin) AS BIGINT) AS count
FROM grid CROSS JOIN e LEFT JOIN b ON b.g = grid.g AND b.bin = grid.bin GROUP BY ALL
