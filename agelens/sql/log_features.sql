-- Log transforms of the skewed measurements.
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
SELECT SEQN, CASE WHEN LBXSCR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSCR, 0)) END AS log_LBXSCR, CASE WHEN LBXSGL IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGL, 0)) END AS log_LBXSGL, CASE WHEN LBXSTR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSTR, 0)) END AS log_LBXSTR, CASE WHEN LBXGH IS NULL THEN NULL ELSE ln(1 + greatest(LBXGH, 0)) END AS log_LBXGH, CASE WHEN LBXSGTSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGTSI, 0)) END AS log_LBXSGTSI, CASE WHEN LBXSATSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSATSI, 0)) END AS log_LBXSATSI, CASE WHEN PAD680 IS NULL THEN NULL ELSE ln(1 + greatest(PAD680, 0)) END AS log_PAD680 FROM cohort
