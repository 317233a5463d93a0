-- top_senders_by_attachments: DuckDB reference SQL over the input tables.
SELECT CAST(row_number() OVER (ORDER BY avg_attachments DESC, "from") AS INTEGER) AS rank, "from", avg_attachments
FROM (SELECT "from", avg(coalesce(len(attachments), 0)) AS avg_attachments FROM email_store GROUP BY "from")
ORDER BY avg_attachments DESC, "from" LIMIT 10
