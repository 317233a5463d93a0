-- email_report_sampled: DuckDB reference SQL over the input tables.
WITH s AS (SELECT * FROM email_store WHERE CAST(('0x' || md5('987654321:' || CAST(email_id AS VARCHAR))[1:8]) AS BIGINT) < 0.3333 * 4294967296)
SELECT count(*) AS total_emails,
       avg(coalesce(len(attachments), 0)) AS avg_attach,
       avg(CAST(length(body) - length(replace(body, ' ', '')) + 1 AS INTEGER)) AS avg_word_count,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coalesce(len(attachments), 0) > 0) / count(*) END AS attachment_share,
       (SELECT CAST(n AS INTEGER) FROM (SELECT coalesce(len(attachments), 0) AS n, count(*) AS c FROM s GROUP BY 1)
        ORDER BY c DESC, n LIMIT 1) AS attachment_mode
FROM s
