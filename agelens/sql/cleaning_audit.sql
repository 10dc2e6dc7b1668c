-- What each cleaning step did to the cohort.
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
k AS (SELECT * FROM cohort WHERE RIDAGEYR < 80),
med AS (SELECT quantile_cont(BMXBMI, 0.5) AS m_BMXBMI, quantile_cont(BMXWT, 0.5) AS m_BMXWT, quantile_cont(BMXHT, 0.5) AS m_BMXHT, quantile_cont(BMXWAIST, 0.5) AS m_BMXWAIST, quantile_cont(LBXSGL, 0.5) AS m_LBXSGL, quantile_cont(LBXGH, 0.5) AS m_LBXGH, quantile_cont(LBXTC, 0.5) AS m_LBXTC, quantile_cont(LBXSTR, 0.5) AS m_LBXSTR, quantile_cont(LBXSCR, 0.5) AS m_LBXSCR, quantile_cont(LBXSUA, 0.5) AS m_LBXSUA, quantile_cont(LBXSCA, 0.5) AS m_LBXSCA, quantile_cont(LBXSATSI, 0.5) AS m_LBXSATSI, quantile_cont(LBXSGTSI, 0.5) AS m_LBXSGTSI, quantile_cont(LBXWBCSI, 0.5) AS m_LBXWBCSI, quantile_cont(LBXRBCSI, 0.5) AS m_LBXRBCSI, quantile_cont(LBXHGB, 0.5) AS m_LBXHGB, quantile_cont(LBXHCT, 0.5) AS m_LBXHCT, quantile_cont(LBXPLTSI, 0.5) AS m_LBXPLTSI, quantile_cont(LBXMCVSI, 0.5) AS m_LBXMCVSI, quantile_cont(PAD680, 0.5) AS m_PAD680, quantile_cont(INDFMPIR, 0.5) AS m_INDFMPIR FROM k),
capv AS (SELECT quantile_cont(coalesce(PAD680, m_PAD680), 0.95) AS cap FROM k, med),
t AS (SELECT (SELECT count(*) FROM cohort) AS rows_before, (SELECT count(*) FROM cohort) - (SELECT count(*) FROM k) AS dropped,
        (SELECT count(*) FROM k) AS kept,
        (SELECT count_if(coalesce(LBXSGL, LBXGH, LBXTC, LBXSTR, LBXSCR, LBXSUA, LBXSCA, LBXSATSI, LBXSGTSI) IS NOT NULL) FROM k) AS ind,
        (SELECT coalesce(sum(CAST(BMXBMI IS NULL AS BIGINT) + CAST(BMXWT IS NULL AS BIGINT) + CAST(BMXHT IS NULL AS BIGINT) + CAST(BMXWAIST IS NULL AS BIGINT) + CAST(LBXSGL IS NULL AS BIGINT) + CAST(LBXGH IS NULL AS BIGINT) + CAST(LBXTC IS NULL AS BIGINT) + CAST(LBXSTR IS NULL AS BIGINT) + CAST(LBXSCR IS NULL AS BIGINT) + CAST(LBXSUA IS NULL AS BIGINT) + CAST(LBXSCA IS NULL AS BIGINT) + CAST(LBXSATSI IS NULL AS BIGINT) + CAST(LBXSGTSI IS NULL AS BIGINT) + CAST(LBXWBCSI IS NULL AS BIGINT) + CAST(LBXRBCSI IS NULL AS BIGINT) + CAST(LBXHGB IS NULL AS BIGINT) + CAST(LBXHCT IS NULL AS BIGINT) + CAST(LBXPLTSI IS NULL AS BIGINT) + CAST(LBXMCVSI IS NULL AS BIGINT) + CAST(PAD680 IS NULL AS BIGINT) + CAST(INDFMPIR IS NULL AS BIGINT)), 0) FROM k) AS miss_before,
        (SELECT coalesce(sum(CAST(coalesce(BMXBMI, m_BMXBMI) IS NULL AS BIGINT) + CAST(coalesce(BMXWT, m_BMXWT) IS NULL AS BIGINT) + CAST(coalesce(BMXHT, m_BMXHT) IS NULL AS BIGINT) + CAST(coalesce(BMXWAIST, m_BMXWAIST) IS NULL AS BIGINT) + CAST(coalesce(LBXSGL, m_LBXSGL) IS NULL AS BIGINT) + CAST(coalesce(LBXGH, m_LBXGH) IS NULL AS BIGINT) + CAST(coalesce(LBXTC, m_LBXTC) IS NULL AS BIGINT) + CAST(coalesce(LBXSTR, m_LBXSTR) IS NULL AS BIGINT) + CAST(coalesce(LBXSCR, m_LBXSCR) IS NULL AS BIGINT) + CAST(coalesce(LBXSUA, m_LBXSUA) IS NULL AS BIGINT) + CAST(coalesce(LBXSCA, m_LBXSCA) IS NULL AS BIGINT) + CAST(coalesce(LBXSATSI, m_LBXSATSI) IS NULL AS BIGINT) + CAST(coalesce(LBXSGTSI, m_LBXSGTSI) IS NULL AS BIGINT) + CAST(coalesce(LBXWBCSI, m_LBXWBCSI) IS NULL AS BIGINT) + CAST(coalesce(LBXRBCSI, m_LBXRBCSI) IS NULL AS BIGINT) + CAST(coalesce(LBXHGB, m_LBXHGB) IS NULL AS BIGINT) + CAST(coalesce(LBXHCT, m_LBXHCT) IS NULL AS BIGINT) + CAST(coalesce(LBXPLTSI, m_LBXPLTSI) IS NULL AS BIGINT) + CAST(coalesce(LBXMCVSI, m_LBXMCVSI) IS NULL AS BIGINT) + CAST(coalesce(PAD680, m_PAD680) IS NULL AS BIGINT) + CAST(coalesce(INDFMPIR, m_INDFMPIR) IS NULL AS BIGINT)), 0) FROM k, med) AS miss_after,
        (SELECT cap FROM capv) AS cap,
        (SELECT count_if(coalesce(PAD680, m_PAD680) > cap) FROM k, med, capv) AS capped)
SELECT step, metric, CAST(value AS DOUBLE) AS value FROM t, LATERAL (VALUES
  ('topcode', 'rows_before', rows_before), ('topcode', 'rows_dropped', dropped),
  ('topcode', 'share_dropped', coalesce(dropped / nullif(rows_before, 0), 0.0)),
  ('presence', 'indicator_count', ind), ('presence', 'indicator_share', coalesce(ind / nullif(kept, 0), 0.0)),
  ('impute', 'missing_cells_before', miss_before), ('impute', 'missing_cells_after', miss_after),
  ('cap', 'cap_value', cap), ('cap', 'capped_rows', capped)) v(step, metric, value)
