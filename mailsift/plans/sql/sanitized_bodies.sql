-- sanitized_bodies: DuckDB reference SQL over the input tables.
SELECT email_id, b AS body, NOT regexp_matches(b, '[^\x00-\x7F]') AS ascii_ok
FROM (SELECT email_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(body, '(?:https?://|www\.)[^\t-\r\x1C-\x1F\x85\p{Z}]*', '', 'g'), '#[\p{L}\p{N}_]+', '', 'g'), '@[\p{L}\p{N}_]+', '', 'g'), '[^\p{L}\p{N}_\t-\r\x1C-\x1F\x85\p{Z}.,!?]', '', 'g') AS b FROM raw_emails WHERE body IS NOT NULL)
