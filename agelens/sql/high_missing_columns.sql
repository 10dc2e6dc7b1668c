-- Cohort columns more than half missing, the ten worst.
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
s AS (
  SELECT 'SEQN' AS "column", coalesce(count_if(SEQN IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'RIDSTATR' AS "column", coalesce(count_if(RIDSTATR IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'RIAGENDR' AS "column", coalesce(count_if(RIAGENDR IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'RIDAGEYR' AS "column", coalesce(count_if(RIDAGEYR IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'RIDRETH3' AS "column", coalesce(count_if(RIDRETH3 IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'DMDEDUC2' AS "column", coalesce(count_if(DMDEDUC2 IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'INDFMPIR' AS "column", coalesce(count_if(INDFMPIR IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'WTINT2YR' AS "column", coalesce(count_if(WTINT2YR IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'WTMEC2YR' AS "column", coalesce(count_if(WTMEC2YR IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'SDMVSTRA' AS "column", coalesce(count_if(SDMVSTRA IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'SDMVPSU' AS "column", coalesce(count_if(SDMVPSU IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'BMDSTATS' AS "column", coalesce(count_if(BMDSTATS IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'BMXWT' AS "column", coalesce(count_if(BMXWT IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'BMXHT' AS "column", coalesce(count_if(BMXHT IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'BMXBMI' AS "column", coalesce(count_if(BMXBMI IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'BMXWAIST' AS "column", coalesce(count_if(BMXWAIST IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'WTLAB2YR' AS "column", coalesce(count_if(WTLAB2YR IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXSGL' AS "column", coalesce(count_if(LBXSGL IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXSTR' AS "column", coalesce(count_if(LBXSTR IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXSCR' AS "column", coalesce(count_if(LBXSCR IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXSUA' AS "column", coalesce(count_if(LBXSUA IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXSCA' AS "column", coalesce(count_if(LBXSCA IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXSATSI' AS "column", coalesce(count_if(LBXSATSI IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXSGTSI' AS "column", coalesce(count_if(LBXSGTSI IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXSTP' AS "column", coalesce(count_if(LBXSTP IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXSNASI' AS "column", coalesce(count_if(LBXSNASI IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXGH' AS "column", coalesce(count_if(LBXGH IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXTC' AS "column", coalesce(count_if(LBXTC IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBDTCSI' AS "column", coalesce(count_if(LBDTCSI IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'SMQ020' AS "column", coalesce(count_if(SMQ020 IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'SMD030' AS "column", coalesce(count_if(SMD030 IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'SMQ040' AS "column", coalesce(count_if(SMQ040 IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXWBCSI' AS "column", coalesce(count_if(LBXWBCSI IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXLYPCT' AS "column", coalesce(count_if(LBXLYPCT IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXRBCSI' AS "column", coalesce(count_if(LBXRBCSI IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXHGB' AS "column", coalesce(count_if(LBXHGB IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXHCT' AS "column", coalesce(count_if(LBXHCT IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXMCVSI' AS "column", coalesce(count_if(LBXMCVSI IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'LBXPLTSI' AS "column", coalesce(count_if(LBXPLTSI IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'PAD790Q' AS "column", coalesce(count_if(PAD790Q IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'PAD790U' AS "column", coalesce(count_if(PAD790U IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'PAD800' AS "column", coalesce(count_if(PAD800 IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'PAD810Q' AS "column", coalesce(count_if(PAD810Q IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'PAD810U' AS "column", coalesce(count_if(PAD810U IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'PAD820' AS "column", coalesce(count_if(PAD820 IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort
  UNION ALL SELECT 'PAD680' AS "column", coalesce(count_if(PAD680 IS NULL) / nullif(count(*), 0), 0.0) AS missing_share FROM cohort),
h AS (SELECT * FROM s WHERE missing_share > 0.50)
SELECT "column", missing_share, CAST(row_number() OVER (ORDER BY missing_share DESC, "column" ASC) AS INTEGER) AS rank,
       CAST((SELECT count(*) FROM h) AS INTEGER) AS n_high FROM h QUALIFY rank <= 10
