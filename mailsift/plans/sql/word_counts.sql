-- word_counts: DuckDB reference SQL over the input tables.
SELECT email_id, CAST(length(body) - length(replace(body, ' ', '')) + 1 AS INTEGER) AS word_count FROM email_store
