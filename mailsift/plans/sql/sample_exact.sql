-- sample_exact: DuckDB reference SQL over the input tables.
WITH hh AS (
  SELECT email_id, CAST(('0x' || md5('987654321:' || CAST(email_id AS VARCHAR))[1:8]) AS BIGINT) AS h FROM email_store
), r AS (SELECT *, row_number() OVER (ORDER BY h, email_id) AS rn FROM hh)
SELECT email_id, h FROM r WHERE rn <= (SELECT floor(count(*) * 0.3333) FROM email_store)
