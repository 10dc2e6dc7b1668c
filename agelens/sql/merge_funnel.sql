-- Rows of each table and rows surviving the join up to each step.
SELECT CAST(1 AS INTEGER) AS step, 'demographics' AS table_name, CAST((SELECT count(*) FROM demographics) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM demographics) AS BIGINT) AS surviving_rows, CAST(11 AS INTEGER) AS cumulative_columns
UNION ALL
SELECT CAST(2 AS INTEGER) AS step, 'body_measures' AS table_name, CAST((SELECT count(*) FROM body_measures) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT SEQN FROM demographics) t1 JOIN (SELECT SEQN FROM body_measures) t2 ON t2.SEQN = t1.SEQN) AS BIGINT) AS surviving_rows, CAST(16 AS INTEGER) AS cumulative_columns
UNION ALL
SELECT CAST(3 AS INTEGER) AS step, 'biochemistry' AS table_name, CAST((SELECT count(*) FROM biochemistry) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT SEQN FROM demographics) t1 JOIN (SELECT SEQN FROM body_measures) t2 ON t2.SEQN = t1.SEQN JOIN (SELECT SEQN FROM biochemistry) t3 ON t3.SEQN = t1.SEQN) AS BIGINT) AS surviving_rows, CAST(26 AS INTEGER) AS cumulative_columns
UNION ALL
SELECT CAST(4 AS INTEGER) AS step, 'glycohemoglobin' AS table_name, CAST((SELECT count(*) FROM glycohemoglobin) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT SEQN FROM demographics) t1 JOIN (SELECT SEQN FROM body_measures) t2 ON t2.SEQN = t1.SEQN JOIN (SELECT SEQN FROM biochemistry) t3 ON t3.SEQN = t1.SEQN JOIN (SELECT SEQN FROM glycohemoglobin) t4 ON t4.SEQN = t1.SEQN) AS BIGINT) AS surviving_rows, CAST(27 AS INTEGER) AS cumulative_columns
UNION ALL
SELECT CAST(5 AS INTEGER) AS step, 'cholesterol' AS table_name, CAST((SELECT count(*) FROM cholesterol) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT SEQN FROM demographics) t1 JOIN (SELECT SEQN FROM body_measures) t2 ON t2.SEQN = t1.SEQN JOIN (SELECT SEQN FROM biochemistry) t3 ON t3.SEQN = t1.SEQN JOIN (SELECT SEQN FROM glycohemoglobin) t4 ON t4.SEQN = t1.SEQN JOIN (SELECT SEQN FROM cholesterol) t5 ON t5.SEQN = t1.SEQN) AS BIGINT) AS surviving_rows, CAST(29 AS INTEGER) AS cumulative_columns
UNION ALL
SELECT CAST(6 AS INTEGER) AS step, 'smoking' AS table_name, CAST((SELECT count(*) FROM smoking) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT SEQN FROM demographics) t1 JOIN (SELECT SEQN FROM body_measures) t2 ON t2.SEQN = t1.SEQN JOIN (SELECT SEQN FROM biochemistry) t3 ON t3.SEQN = t1.SEQN JOIN (SELECT SEQN FROM glycohemoglobin) t4 ON t4.SEQN = t1.SEQN JOIN (SELECT SEQN FROM cholesterol) t5 ON t5.SEQN = t1.SEQN JOIN (SELECT SEQN FROM smoking) t6 ON t6.SEQN = t1.SEQN) AS BIGINT) AS surviving_rows, CAST(32 AS INTEGER) AS cumulative_columns
UNION ALL
SELECT CAST(7 AS INTEGER) AS step, 'blood_count' AS table_name, CAST((SELECT count(*) FROM blood_count) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT SEQN FROM demographics) t1 JOIN (SELECT SEQN FROM body_measures) t2 ON t2.SEQN = t1.SEQN JOIN (SELECT SEQN FROM biochemistry) t3 ON t3.SEQN = t1.SEQN JOIN (SELECT SEQN FROM glycohemoglobin) t4 ON t4.SEQN = t1.SEQN JOIN (SELECT SEQN FROM cholesterol) t5 ON t5.SEQN = t1.SEQN JOIN (SELECT SEQN FROM smoking) t6 ON t6.SEQN = t1.SEQN JOIN (SELECT SEQN FROM blood_count) t7 ON t7.SEQN = t1.SEQN) AS BIGINT) AS surviving_rows, CAST(39 AS INTEGER) AS cumulative_columns
UNION ALL
SELECT CAST(8 AS INTEGER) AS step, 'physical_activity' AS table_name, CAST((SELECT count(*) FROM physical_activity) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT SEQN FROM demographics) t1 JOIN (SELECT SEQN FROM body_measures) t2 ON t2.SEQN = t1.SEQN JOIN (SELECT SEQN FROM biochemistry) t3 ON t3.SEQN = t1.SEQN JOIN (SELECT SEQN FROM glycohemoglobin) t4 ON t4.SEQN = t1.SEQN JOIN (SELECT SEQN FROM cholesterol) t5 ON t5.SEQN = t1.SEQN JOIN (SELECT SEQN FROM smoking) t6 ON t6.SEQN = t1.SEQN JOIN (SELECT SEQN FROM blood_count) t7 ON t7.SEQN = t1.SEQN JOIN (SELECT SEQN FROM physical_activity) t8 ON t8.SEQN = t1.SEQN) AS BIGINT) AS surviving_rows, CAST(46 AS INTEGER) AS cumulative_columns
