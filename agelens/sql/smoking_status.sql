-- Smoking status, first-match rule.
SELECT SEQN, CASE WHEN SMQ020 = 2 THEN 'Never Smoker' WHEN SMQ040 IN (1, 2) THEN 'Current Smoker' WHEN SMQ040 = 3 THEN 'Former Smoker' ELSE 'Never Smoker' END AS smoking_status FROM smoking
