-- Sex code as a label.
SELECT SEQN, CASE RIAGENDR WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS sex_label FROM demographics
