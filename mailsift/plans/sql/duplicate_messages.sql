-- duplicate_messages: DuckDB reference SQL over the input tables.
WITH h AS (SELECT path, sha256(content) AS content_sha256 FROM message_files)
SELECT path, content_sha256, min(path) OVER (PARTITION BY content_sha256) AS original_path,
       path <> min(path) OVER (PARTITION BY content_sha256) AS is_copy,
       count(*) OVER (PARTITION BY content_sha256) AS copies
FROM h
