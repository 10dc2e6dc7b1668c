-- Sedentary minutes capped at their interpolated 95th percentile.
WITH c AS (SELECT quantile_cont(PAD680, 0.95) AS cap FROM physical_activity)
SELECT SEQN, CASE WHEN PAD680 > cap THEN cap ELSE PAD680 END AS PAD680, cap FROM physical_activity, c
