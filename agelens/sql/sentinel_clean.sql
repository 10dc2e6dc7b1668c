-- Activity answers with missing and non-response codes as zero.
SELECT SEQN, CASE WHEN PAD790Q IS NULL OR PAD790Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD790Q END AS PAD790Q, CASE WHEN PAD800 IS NULL OR PAD800 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD800 END AS PAD800, CASE WHEN PAD810Q IS NULL OR PAD810Q IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD810Q END AS PAD810Q, CASE WHEN PAD820 IS NULL OR PAD820 IN (7777, 9999, 77777, 99999) THEN 0.0 ELSE PAD820 END AS PAD820 FROM physical_activity
