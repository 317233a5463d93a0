-- longest_email: DuckDB reference SQL over the input tables.
SELECT email_id, "from", "to", "date", subject, body, attachments, CAST(length(body) - length(replace(body, ' ', '')) + 1 AS INTEGER) AS word_count
FROM email_store ORDER BY word_count DESC, email_id LIMIT 1
