-- sender_addresses: DuckDB reference SQL over the input tables.
SELECT email_id, fa AS from_addr, regexp_matches(fa, '^[^@]+@[^@]+\.[^@]+') AS from_ok, ta AS to_addr, regexp_matches(ta, '^[^@]+@[^@]+\.[^@]+') AS to_ok
FROM (SELECT email_id, CASE WHEN regexp_matches("from", '<[^\n>]*>') THEN regexp_extract("from", '<([^\n>]*)>', 1) ELSE regexp_replace("from", '^[\t-\r\x1C-\x1F\x85\p{Z}]+|[\t-\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') END AS fa, CASE WHEN regexp_matches("to", '<[^\n>]*>') THEN regexp_extract("to", '<([^\n>]*)>', 1) ELSE regexp_replace("to", '^[\t-\r\x1C-\x1F\x85\p{Z}]+|[\t-\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') END AS ta FROM raw_emails)
