-- top_senders: DuckDB reference SQL over the input tables.
SELECT CAST(row_number() OVER (ORDER BY count DESC, "from") AS INTEGER) AS rank, "from", count
FROM (SELECT "from", count(*) AS count FROM email_store GROUP BY "from") ORDER BY count DESC, "from" LIMIT 10
