-- Correlation of each measurement and log form with age, ranked.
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
),
c AS (
  SELECT 'BMXBMI' AS feature, CAST(regr_count(RIDAGEYR, BMXBMI) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, BMXBMI) >= 2 AND regr_sxx(RIDAGEYR, BMXBMI) > 0 AND regr_syy(RIDAGEYR, BMXBMI) > 0 THEN regr_sxy(RIDAGEYR, BMXBMI) / sqrt(regr_sxx(RIDAGEYR, BMXBMI) * regr_syy(RIDAGEYR, BMXBMI)) END AS r FROM cohort
  UNION ALL SELECT 'BMXWT' AS feature, CAST(regr_count(RIDAGEYR, BMXWT) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, BMXWT) >= 2 AND regr_sxx(RIDAGEYR, BMXWT) > 0 AND regr_syy(RIDAGEYR, BMXWT) > 0 THEN regr_sxy(RIDAGEYR, BMXWT) / sqrt(regr_sxx(RIDAGEYR, BMXWT) * regr_syy(RIDAGEYR, BMXWT)) END AS r FROM cohort
  UNION ALL SELECT 'BMXHT' AS feature, CAST(regr_count(RIDAGEYR, BMXHT) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, BMXHT) >= 2 AND regr_sxx(RIDAGEYR, BMXHT) > 0 AND regr_syy(RIDAGEYR, BMXHT) > 0 THEN regr_sxy(RIDAGEYR, BMXHT) / sqrt(regr_sxx(RIDAGEYR, BMXHT) * regr_syy(RIDAGEYR, BMXHT)) END AS r FROM cohort
  UNION ALL SELECT 'BMXWAIST' AS feature, CAST(regr_count(RIDAGEYR, BMXWAIST) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, BMXWAIST) >= 2 AND regr_sxx(RIDAGEYR, BMXWAIST) > 0 AND regr_syy(RIDAGEYR, BMXWAIST) > 0 THEN regr_sxy(RIDAGEYR, BMXWAIST) / sqrt(regr_sxx(RIDAGEYR, BMXWAIST) * regr_syy(RIDAGEYR, BMXWAIST)) END AS r FROM cohort
  UNION ALL SELECT 'LBXSGL' AS feature, CAST(regr_count(RIDAGEYR, LBXSGL) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXSGL) >= 2 AND regr_sxx(RIDAGEYR, LBXSGL) > 0 AND regr_syy(RIDAGEYR, LBXSGL) > 0 THEN regr_sxy(RIDAGEYR, LBXSGL) / sqrt(regr_sxx(RIDAGEYR, LBXSGL) * regr_syy(RIDAGEYR, LBXSGL)) END AS r FROM cohort
  UNION ALL SELECT 'LBXGH' AS feature, CAST(regr_count(RIDAGEYR, LBXGH) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXGH) >= 2 AND regr_sxx(RIDAGEYR, LBXGH) > 0 AND regr_syy(RIDAGEYR, LBXGH) > 0 THEN regr_sxy(RIDAGEYR, LBXGH) / sqrt(regr_sxx(RIDAGEYR, LBXGH) * regr_syy(RIDAGEYR, LBXGH)) END AS r FROM cohort
  UNION ALL SELECT 'LBXTC' AS feature, CAST(regr_count(RIDAGEYR, LBXTC) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXTC) >= 2 AND regr_sxx(RIDAGEYR, LBXTC) > 0 AND regr_syy(RIDAGEYR, LBXTC) > 0 THEN regr_sxy(RIDAGEYR, LBXTC) / sqrt(regr_sxx(RIDAGEYR, LBXTC) * regr_syy(RIDAGEYR, LBXTC)) END AS r FROM cohort
  UNION ALL SELECT 'LBXSTR' AS feature, CAST(regr_count(RIDAGEYR, LBXSTR) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXSTR) >= 2 AND regr_sxx(RIDAGEYR, LBXSTR) > 0 AND regr_syy(RIDAGEYR, LBXSTR) > 0 THEN regr_sxy(RIDAGEYR, LBXSTR) / sqrt(regr_sxx(RIDAGEYR, LBXSTR) * regr_syy(RIDAGEYR, LBXSTR)) END AS r FROM cohort
  UNION ALL SELECT 'LBXSCR' AS feature, CAST(regr_count(RIDAGEYR, LBXSCR) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXSCR) >= 2 AND regr_sxx(RIDAGEYR, LBXSCR) > 0 AND regr_syy(RIDAGEYR, LBXSCR) > 0 THEN regr_sxy(RIDAGEYR, LBXSCR) / sqrt(regr_sxx(RIDAGEYR, LBXSCR) * regr_syy(RIDAGEYR, LBXSCR)) END AS r FROM cohort
  UNION ALL SELECT 'LBXSUA' AS feature, CAST(regr_count(RIDAGEYR, LBXSUA) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXSUA) >= 2 AND regr_sxx(RIDAGEYR, LBXSUA) > 0 AND regr_syy(RIDAGEYR, LBXSUA) > 0 THEN regr_sxy(RIDAGEYR, LBXSUA) / sqrt(regr_sxx(RIDAGEYR, LBXSUA) * regr_syy(RIDAGEYR, LBXSUA)) END AS r FROM cohort
  UNION ALL SELECT 'LBXSCA' AS feature, CAST(regr_count(RIDAGEYR, LBXSCA) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXSCA) >= 2 AND regr_sxx(RIDAGEYR, LBXSCA) > 0 AND regr_syy(RIDAGEYR, LBXSCA) > 0 THEN regr_sxy(RIDAGEYR, LBXSCA) / sqrt(regr_sxx(RIDAGEYR, LBXSCA) * regr_syy(RIDAGEYR, LBXSCA)) END AS r FROM cohort
  UNION ALL SELECT 'LBXSATSI' AS feature, CAST(regr_count(RIDAGEYR, LBXSATSI) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXSATSI) >= 2 AND regr_sxx(RIDAGEYR, LBXSATSI) > 0 AND regr_syy(RIDAGEYR, LBXSATSI) > 0 THEN regr_sxy(RIDAGEYR, LBXSATSI) / sqrt(regr_sxx(RIDAGEYR, LBXSATSI) * regr_syy(RIDAGEYR, LBXSATSI)) END AS r FROM cohort
  UNION ALL SELECT 'LBXSGTSI' AS feature, CAST(regr_count(RIDAGEYR, LBXSGTSI) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXSGTSI) >= 2 AND regr_sxx(RIDAGEYR, LBXSGTSI) > 0 AND regr_syy(RIDAGEYR, LBXSGTSI) > 0 THEN regr_sxy(RIDAGEYR, LBXSGTSI) / sqrt(regr_sxx(RIDAGEYR, LBXSGTSI) * regr_syy(RIDAGEYR, LBXSGTSI)) END AS r FROM cohort
  UNION ALL SELECT 'LBXWBCSI' AS feature, CAST(regr_count(RIDAGEYR, LBXWBCSI) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXWBCSI) >= 2 AND regr_sxx(RIDAGEYR, LBXWBCSI) > 0 AND regr_syy(RIDAGEYR, LBXWBCSI) > 0 THEN regr_sxy(RIDAGEYR, LBXWBCSI) / sqrt(regr_sxx(RIDAGEYR, LBXWBCSI) * regr_syy(RIDAGEYR, LBXWBCSI)) END AS r FROM cohort
  UNION ALL SELECT 'LBXRBCSI' AS feature, CAST(regr_count(RIDAGEYR, LBXRBCSI) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXRBCSI) >= 2 AND regr_sxx(RIDAGEYR, LBXRBCSI) > 0 AND regr_syy(RIDAGEYR, LBXRBCSI) > 0 THEN regr_sxy(RIDAGEYR, LBXRBCSI) / sqrt(regr_sxx(RIDAGEYR, LBXRBCSI) * regr_syy(RIDAGEYR, LBXRBCSI)) END AS r FROM cohort
  UNION ALL SELECT 'LBXHGB' AS feature, CAST(regr_count(RIDAGEYR, LBXHGB) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXHGB) >= 2 AND regr_sxx(RIDAGEYR, LBXHGB) > 0 AND regr_syy(RIDAGEYR, LBXHGB) > 0 THEN regr_sxy(RIDAGEYR, LBXHGB) / sqrt(regr_sxx(RIDAGEYR, LBXHGB) * regr_syy(RIDAGEYR, LBXHGB)) END AS r FROM cohort
  UNION ALL SELECT 'LBXHCT' AS feature, CAST(regr_count(RIDAGEYR, LBXHCT) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXHCT) >= 2 AND regr_sxx(RIDAGEYR, LBXHCT) > 0 AND regr_syy(RIDAGEYR, LBXHCT) > 0 THEN regr_sxy(RIDAGEYR, LBXHCT) / sqrt(regr_sxx(RIDAGEYR, LBXHCT) * regr_syy(RIDAGEYR, LBXHCT)) END AS r FROM cohort
  UNION ALL SELECT 'LBXPLTSI' AS feature, CAST(regr_count(RIDAGEYR, LBXPLTSI) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXPLTSI) >= 2 AND regr_sxx(RIDAGEYR, LBXPLTSI) > 0 AND regr_syy(RIDAGEYR, LBXPLTSI) > 0 THEN regr_sxy(RIDAGEYR, LBXPLTSI) / sqrt(regr_sxx(RIDAGEYR, LBXPLTSI) * regr_syy(RIDAGEYR, LBXPLTSI)) END AS r FROM cohort
  UNION ALL SELECT 'LBXMCVSI' AS feature, CAST(regr_count(RIDAGEYR, LBXMCVSI) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, LBXMCVSI) >= 2 AND regr_sxx(RIDAGEYR, LBXMCVSI) > 0 AND regr_syy(RIDAGEYR, LBXMCVSI) > 0 THEN regr_sxy(RIDAGEYR, LBXMCVSI) / sqrt(regr_sxx(RIDAGEYR, LBXMCVSI) * regr_syy(RIDAGEYR, LBXMCVSI)) END AS r FROM cohort
  UNION ALL SELECT 'PAD680' AS feature, CAST(regr_count(RIDAGEYR, PAD680) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, PAD680) >= 2 AND regr_sxx(RIDAGEYR, PAD680) > 0 AND regr_syy(RIDAGEYR, PAD680) > 0 THEN regr_sxy(RIDAGEYR, PAD680) / sqrt(regr_sxx(RIDAGEYR, PAD680) * regr_syy(RIDAGEYR, PAD680)) END AS r FROM cohort
  UNION ALL SELECT 'INDFMPIR' AS feature, CAST(regr_count(RIDAGEYR, INDFMPIR) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, INDFMPIR) >= 2 AND regr_sxx(RIDAGEYR, INDFMPIR) > 0 AND regr_syy(RIDAGEYR, INDFMPIR) > 0 THEN regr_sxy(RIDAGEYR, INDFMPIR) / sqrt(regr_sxx(RIDAGEYR, INDFMPIR) * regr_syy(RIDAGEYR, INDFMPIR)) END AS r FROM cohort
  UNION ALL SELECT 'log_LBXSCR' AS feature, CAST(regr_count(RIDAGEYR, CASE WHEN LBXSCR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSCR, 0)) END) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, CASE WHEN LBXSCR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSCR, 0)) END) >= 2 AND regr_sxx(RIDAGEYR, CASE WHEN LBXSCR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSCR, 0)) END) > 0 AND regr_syy(RIDAGEYR, CASE WHEN LBXSCR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSCR, 0)) END) > 0 THEN regr_sxy(RIDAGEYR, CASE WHEN LBXSCR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSCR, 0)) END) / sqrt(regr_sxx(RIDAGEYR, CASE WHEN LBXSCR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSCR, 0)) END) * regr_syy(RIDAGEYR, CASE WHEN LBXSCR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSCR, 0)) END)) END AS r FROM cohort
  UNION ALL SELECT 'log_LBXSGL' AS feature, CAST(regr_count(RIDAGEYR, CASE WHEN LBXSGL IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGL, 0)) END) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, CASE WHEN LBXSGL IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGL, 0)) END) >= 2 AND regr_sxx(RIDAGEYR, CASE WHEN LBXSGL IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGL, 0)) END) > 0 AND regr_syy(RIDAGEYR, CASE WHEN LBXSGL IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGL, 0)) END) > 0 THEN regr_sxy(RIDAGEYR, CASE WHEN LBXSGL IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGL, 0)) END) / sqrt(regr_sxx(RIDAGEYR, CASE WHEN LBXSGL IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGL, 0)) END) * regr_syy(RIDAGEYR, CASE WHEN LBXSGL IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGL, 0)) END)) END AS r FROM cohort
  UNION ALL SELECT 'log_LBXSTR' AS feature, CAST(regr_count(RIDAGEYR, CASE WHEN LBXSTR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSTR, 0)) END) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, CASE WHEN LBXSTR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSTR, 0)) END) >= 2 AND regr_sxx(RIDAGEYR, CASE WHEN LBXSTR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSTR, 0)) END) > 0 AND regr_syy(RIDAGEYR, CASE WHEN LBXSTR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSTR, 0)) END) > 0 THEN regr_sxy(RIDAGEYR, CASE WHEN LBXSTR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSTR, 0)) END) / sqrt(regr_sxx(RIDAGEYR, CASE WHEN LBXSTR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSTR, 0)) END) * regr_syy(RIDAGEYR, CASE WHEN LBXSTR IS NULL THEN NULL ELSE ln(1 + greatest(LBXSTR, 0)) END)) END AS r FROM cohort
  UNION ALL SELECT 'log_LBXGH' AS feature, CAST(regr_count(RIDAGEYR, CASE WHEN LBXGH IS NULL THEN NULL ELSE ln(1 + greatest(LBXGH, 0)) END) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, CASE WHEN LBXGH IS NULL THEN NULL ELSE ln(1 + greatest(LBXGH, 0)) END) >= 2 AND regr_sxx(RIDAGEYR, CASE WHEN LBXGH IS NULL THEN NULL ELSE ln(1 + greatest(LBXGH, 0)) END) > 0 AND regr_syy(RIDAGEYR, CASE WHEN LBXGH IS NULL THEN NULL ELSE ln(1 + greatest(LBXGH, 0)) END) > 0 THEN regr_sxy(RIDAGEYR, CASE WHEN LBXGH IS NULL THEN NULL ELSE ln(1 + greatest(LBXGH, 0)) END) / sqrt(regr_sxx(RIDAGEYR, CASE WHEN LBXGH IS NULL THEN NULL ELSE ln(1 + greatest(LBXGH, 0)) END) * regr_syy(RIDAGEYR, CASE WHEN LBXGH IS NULL THEN NULL ELSE ln(1 + greatest(LBXGH, 0)) END)) END AS r FROM cohort
  UNION ALL SELECT 'log_LBXSGTSI' AS feature, CAST(regr_count(RIDAGEYR, CASE WHEN LBXSGTSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGTSI, 0)) END) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, CASE WHEN LBXSGTSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGTSI, 0)) END) >= 2 AND regr_sxx(RIDAGEYR, CASE WHEN LBXSGTSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGTSI, 0)) END) > 0 AND regr_syy(RIDAGEYR, CASE WHEN LBXSGTSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGTSI, 0)) END) > 0 THEN regr_sxy(RIDAGEYR, CASE WHEN LBXSGTSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGTSI, 0)) END) / sqrt(regr_sxx(RIDAGEYR, CASE WHEN LBXSGTSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGTSI, 0)) END) * regr_syy(RIDAGEYR, CASE WHEN LBXSGTSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSGTSI, 0)) END)) END AS r FROM cohort
  UNION ALL SELECT 'log_LBXSATSI' AS feature, CAST(regr_count(RIDAGEYR, CASE WHEN LBXSATSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSATSI, 0)) END) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, CASE WHEN LBXSATSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSATSI, 0)) END) >= 2 AND regr_sxx(RIDAGEYR, CASE WHEN LBXSATSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSATSI, 0)) END) > 0 AND regr_syy(RIDAGEYR, CASE WHEN LBXSATSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSATSI, 0)) END) > 0 THEN regr_sxy(RIDAGEYR, CASE WHEN LBXSATSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSATSI, 0)) END) / sqrt(regr_sxx(RIDAGEYR, CASE WHEN LBXSATSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSATSI, 0)) END) * regr_syy(RIDAGEYR, CASE WHEN LBXSATSI IS NULL THEN NULL ELSE ln(1 + greatest(LBXSATSI, 0)) END)) END AS r FROM cohort
  UNION ALL SELECT 'log_PAD680' AS feature, CAST(regr_count(RIDAGEYR, CASE WHEN PAD680 IS NULL THEN NULL ELSE ln(1 + greatest(PAD680, 0)) END) AS BIGINT) AS n, CASE WHEN regr_count(RIDAGEYR, CASE WHEN PAD680 IS NULL THEN NULL ELSE ln(1 + greatest(PAD680, 0)) END) >= 2 AND regr_sxx(RIDAGEYR, CASE WHEN PAD680 IS NULL THEN NULL ELSE ln(1 + greatest(PAD680, 0)) END) > 0 AND regr_syy(RIDAGEYR, CASE WHEN PAD680 IS NULL THEN NULL ELSE ln(1 + greatest(PAD680, 0)) END) > 0 THEN regr_sxy(RIDAGEYR, CASE WHEN PAD680 IS NULL THEN NULL ELSE ln(1 + greatest(PAD680, 0)) END) / sqrt(regr_sxx(RIDAGEYR, CASE WHEN PAD680 IS NULL THEN NULL ELSE ln(1 + greatest(PAD680, 0)) END) * regr_syy(RIDAGEYR, CASE WHEN PAD680 IS NULL THEN NULL ELSE ln(1 + greatest(PAD680, 0)) END)) END AS r FROM cohort)
SELECT feature, n, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature ASC) AS INTEGER) AS rank FROM c
