-- Survey-weighted means per sex and age bracket, with errors from strata and sampling units.
WITH cohort AS (
  SELECT d.*, b.* EXCLUDE (SEQN), bc.* EXCLUDE (SEQN), g.* EXCLUDE (SEQN, WTLAB2YR), c.* EXCLUDE (SEQN),
         s.* EXCLUDE (SEQN), bl.* EXCLUDE (SEQN), pa.* EXCLUDE (SEQN),
         CASE RIAGENDR WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS sex_label,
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
),
y AS (
  SELECT * FROM (
    UNPIVOT cohort ON BMXBMI, BMXWT, BMXHT, BMXWAIST, LBXSGL, LBXGH, LBXTC, LBXSTR, LBXSCR, LBXSUA, LBXSCA, LBXSATSI, LBXSGTSI,
                      LBXWBCSI, LBXRBCSI, LBXHGB, LBXHCT, LBXPLTSI, LBXMCVSI, PAD680, INDFMPIR INTO NAME "column" VALUE y)
  WHERE sex_label IS NOT NULL AND age_bracket IS NOT NULL AND WTMEC2YR > 0
),
cells AS (
  SELECT sex_label, age_bracket, "column", count(*) AS n, sum(WTMEC2YR) AS population, sum(WTMEC2YR * y) / sum(WTMEC2YR) AS mean
  FROM y GROUP BY ALL
),
units AS (SELECT DISTINCT SDMVSTRA, SDMVPSU FROM cohort),
z AS (
  SELECT c.sex_label, c.age_bracket, c."column", u.SDMVSTRA, u.SDMVPSU,
         coalesce(sum(y.WTMEC2YR * (y.y - c.mean)), 0) / any_value(c.population) AS z
  FROM cells c CROSS JOIN units u
  LEFT JOIN y ON y.sex_label = c.sex_label AND y.age_bracket = c.age_bracket AND y."column" = c."column"
             AND y.SDMVSTRA = u.SDMVSTRA AND y.SDMVPSU = u.SDMVPSU
  GROUP BY ALL
),
strata AS (
  SELECT sex_label, age_bracket, "column", coalesce(count(*) * var_samp(z), 0) AS v FROM z
  GROUP BY sex_label, age_bracket, "column", SDMVSTRA
),
errors AS (SELECT sex_label, age_bracket, "column", sqrt(sum(v)) AS se FROM strata GROUP BY ALL)
SELECT sex_label, age_bracket, "column", n, population, mean, CASE WHEN se < 1e-9 * abs(mean) THEN 0 ELSE se END AS se
FROM cells JOIN errors USING (sex_label, age_bracket, "column")
