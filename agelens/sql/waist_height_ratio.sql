-- Waist-to-height ratio per body measurement row.
SELECT SEQN, CASE WHEN BMXHT = 0 THEN NULL ELSE BMXWAIST / BMXHT END AS WHtR FROM body_measures
