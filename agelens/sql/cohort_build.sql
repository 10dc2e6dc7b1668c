-- The joined cohort: inner join on SEQN in catalog order, first table's columns win.
WITH cohort AS (
  SELECT d.*, b.* EXCLUDE (SEQN), bc.* EXCLUDE (SEQN), g.* EXCLUDE (SEQN, WTLAB2YR), c.* EXCLUDE (SEQN),
         s.* EXCLUDE (SEQN), bl.* EXCLUDE (SEQN), pa.* EXCLUDE (SEQN)
  FROM demographics d
  JOIN body_measures b ON b.SEQN = d.SEQN
  JOIN biochemistry bc ON bc.SEQN = d.SEQN
  JOIN glycohemoglobin g ON g.SEQN = d.SEQN
  JOIN cholesterol c ON c.SEQN = d.SEQN
  JOIN smoking s ON s.SEQN = d.SEQN
  JOIN blood_count bl ON bl.SEQN = d.SEQN
  JOIN physical_activity pa ON pa.SEQN = d.SEQN
)
SELECT * FROM cohort
