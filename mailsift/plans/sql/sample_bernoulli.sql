-- sample_bernoulli: DuckDB reference SQL over the input tables.
SELECT email_id, h FROM (
  SELECT email_id, CAST(('0x' || md5('987654321:' || CAST(email_id AS VARCHAR))[1:8]) AS BIGINT) AS h FROM email_store)
WHERE h < 0.3333 * 4294967296
