-- Rows kept by the age top-code filter.
SELECT SEQN, RIDAGEYR FROM demographics WHERE RIDAGEYR < 80
