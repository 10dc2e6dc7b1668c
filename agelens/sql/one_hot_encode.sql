-- Smoking status (first-match rule) with one 0/1 column per non-baseline label.
WITH s AS (
  SELECT SEQN, CASE WHEN SMQ020 = 2 THEN 'Never Smoker' WHEN SMQ040 IN (1, 2) THEN 'Current Smoker' WHEN SMQ040 = 3 THEN 'Former Smoker' ELSE 'Never Smoker' END AS smoking_status FROM smoking
)
SELECT SEQN, smoking_status,
       CAST(smoking_status = 'Current Smoker' AS BIGINT) AS "smoking_Current Smoker",
       CAST(smoking_status = 'Former Smoker' AS BIGINT) AS "smoking_Former Smoker"
FROM s
