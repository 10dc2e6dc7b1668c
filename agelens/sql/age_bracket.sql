-- Right-closed age brackets.
SELECT SEQN, CASE WHEN RIDAGEYR > 17 AND RIDAGEYR <= 34 THEN '18-34' WHEN RIDAGEYR > 34 AND RIDAGEYR <= 49 THEN '35-49' WHEN RIDAGEYR > 49 AND RIDAGEYR <= 64 THEN '50-64' WHEN RIDAGEYR > 64 AND RIDAGEYR <= 80 THEN '65-79' END AS age_bracket,
  CAST(CASE WHEN RIDAGEYR > 17 AND RIDAGEYR <= 34 THEN 0 WHEN RIDAGEYR > 34 AND RIDAGEYR <= 49 THEN 1 WHEN RIDAGEYR > 49 AND RIDAGEYR <= 64 THEN 2 WHEN RIDAGEYR > 64 AND RIDAGEYR <= 80 THEN 3 END AS INTEGER) AS age_ordinal FROM demographics
