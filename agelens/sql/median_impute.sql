-- Biochemistry with NULLs filled by exact column medians.
WITH m AS (SELECT quantile_cont(LBXSGL, 0.5) AS m_LBXSGL, quantile_cont(LBXSTR, 0.5) AS m_LBXSTR, quantile_cont(LBXSCR, 0.5) AS m_LBXSCR, quantile_cont(LBXSUA, 0.5) AS m_LBXSUA, quantile_cont(LBXSCA, 0.5) AS m_LBXSCA, quantile_cont(LBXSATSI, 0.5) AS m_LBXSATSI, quantile_cont(LBXSGTSI, 0.5) AS m_LBXSGTSI FROM biochemistry)
SELECT SEQN, coalesce(LBXSGL, m_LBXSGL) AS LBXSGL, coalesce(LBXSTR, m_LBXSTR) AS LBXSTR, coalesce(LBXSCR, m_LBXSCR) AS LBXSCR, coalesce(LBXSUA, m_LBXSUA) AS LBXSUA, coalesce(LBXSCA, m_LBXSCA) AS LBXSCA, coalesce(LBXSATSI, m_LBXSATSI) AS LBXSATSI, coalesce(LBXSGTSI, m_LBXSGTSI) AS LBXSGTSI FROM biochemistry, m
