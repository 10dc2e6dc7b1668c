-- Blood counts without hematocrit.
SELECT * EXCLUDE (LBXHCT) FROM blood_count
