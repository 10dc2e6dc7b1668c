-- Smoking status, exploration rule.
SELECT SEQN, CASE WHEN SMQ020 = 2 THEN 'Never Smoker' WHEN SMQ020 = 1 AND SMQ040 = 3 THEN 'Former Smoker' WHEN SMQ020 = 1 THEN 'Current Smoker' END AS smoking_status_strict FROM smoking
