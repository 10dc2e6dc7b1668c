-- Sex as 1 for male, else 0.
SELECT SEQN, CAST(coalesce(RIAGENDR = 1, false) AS BIGINT) AS sex_encoded FROM demographics
