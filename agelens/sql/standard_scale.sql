-- Blood counts as z-scores with the population deviation.
WITH s AS (SELECT avg(LBXWBCSI) AS m_LBXWBCSI, stddev_pop(LBXWBCSI) AS s_LBXWBCSI, avg(LBXRBCSI) AS m_LBXRBCSI, stddev_pop(LBXRBCSI) AS s_LBXRBCSI, avg(LBXHGB) AS m_LBXHGB, stddev_pop(LBXHGB) AS s_LBXHGB, avg(LBXMCVSI) AS m_LBXMCVSI, stddev_pop(LBXMCVSI) AS s_LBXMCVSI, avg(LBXPLTSI) AS m_LBXPLTSI, stddev_pop(LBXPLTSI) AS s_LBXPLTSI FROM blood_count)
SELECT SEQN, (LBXWBCSI - m_LBXWBCSI) / CASE WHEN s_LBXWBCSI = 0 THEN 1 ELSE s_LBXWBCSI END AS LBXWBCSI, (LBXRBCSI - m_LBXRBCSI) / CASE WHEN s_LBXRBCSI = 0 THEN 1 ELSE s_LBXRBCSI END AS LBXRBCSI, (LBXHGB - m_LBXHGB) / CASE WHEN s_LBXHGB = 0 THEN 1 ELSE s_LBXHGB END AS LBXHGB, (LBXMCVSI - m_LBXMCVSI) / CASE WHEN s_LBXMCVSI = 0 THEN 1 ELSE s_LBXMCVSI END AS LBXMCVSI, (LBXPLTSI - m_LBXPLTSI) / CASE WHEN s_LBXPLTSI = 0 THEN 1 ELSE s_LBXPLTSI END AS LBXPLTSI FROM blood_count, s
