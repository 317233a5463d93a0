-- clean_daily_traffic: DuckDB reference SQL over the input tables.
WITH labelled AS (
  SELECT *, CASE
      WHEN "from" IS NULL THEN 'missing_from'
      WHEN "to" IS NULL THEN 'missing_to'
      WHEN NOT coalesce(regexp_matches(CASE WHEN regexp_matches("from", '<[^\n>]*>') THEN regexp_extract("from", '<([^\n>]*)>', 1) ELSE regexp_replace("from", '^[\t-\r\x1C-\x1F\x85\p{Z}]+|[\t-\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') END, '^[^@]+@[^@]+\.[^@]+'), false) THEN 'invalid_from'
      WHEN NOT coalesce(regexp_matches(CASE WHEN regexp_matches("to", '<[^\n>]*>') THEN regexp_extract("to", '<([^\n>]*)>', 1) ELSE regexp_replace("to", '^[\t-\r\x1C-\x1F\x85\p{Z}]+|[\t-\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') END, '^[^@]+@[^@]+\.[^@]+'), false) THEN 'invalid_to'
      WHEN "date" IS NULL THEN 'missing_date'
      WHEN (CASE WHEN regexp_matches("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$') THEN CASE WHEN CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS INT) <= 23 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS INT) <= 59 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS INT) <= 59 THEN try(make_timestamp(CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 3) AS BIGINT), CAST(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 2))), 0) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 1) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS DOUBLE))) - to_seconds((CASE WHEN regexp_matches(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7), '^[+-]') THEN (CASE WHEN regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[1] = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[2:3] AS INT) * 3600 + CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[4:5] AS INT) * 60) ELSE 0 END)) END WHEN regexp_matches("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$') THEN CASE WHEN CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS INT) <= 23 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS INT) <= 59 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS INT) <= 59 THEN try(make_timestamp(CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 1) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 2) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 3) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS DOUBLE))) - to_seconds((CASE WHEN regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7) = 'Z' THEN 0 ELSE (CASE WHEN regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[1] = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[2:3] AS INT) * 3600 + CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[5:6] AS INT) * 60) END)) END WHEN regexp_matches("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$') THEN CASE WHEN CAST(0 AS INT) <= 23 AND CAST(0 AS INT) <= 59 AND CAST(0 AS INT) <= 59 THEN try(make_timestamp(CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 1) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 2) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 3) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS DOUBLE))) - to_seconds(0) END END) IS NULL THEN 'invalid_date'
      WHEN body IS NULL THEN 'missing_body'
      WHEN NOT NOT regexp_matches(regexp_replace(regexp_replace(regexp_replace(regexp_replace(body, '(?:https?://|www\.)[^\t-\r\x1C-\x1F\x85\p{Z}]*', '', 'g'), '#[\p{L}\p{N}_]+', '', 'g'), '@[\p{L}\p{N}_]+', '', 'g'), '[^\p{L}\p{N}_\t-\r\x1C-\x1F\x85\p{Z}.,!?]', '', 'g'), '[^\x00-\x7F]') THEN 'non_ascii_body'
    END AS reason FROM raw_emails
),
valid AS (
  SELECT *, min(email_id) OVER (PARTITION BY "from", "to", "date") AS first_email_id
  FROM labelled WHERE reason IS NULL
),
fresh AS (
  SELECT v.email_id FROM valid v
  WHERE v.email_id = v.first_email_id
    AND NOT EXISTS (SELECT 1 FROM email_store s
                    WHERE s."from" = v."from" AND s."to" = v."to" AND s."date" = v."date")
),
outcomes AS (
  SELECT l.*, coalesce(l.reason, CASE WHEN f.email_id IS NOT NULL THEN 'accepted' ELSE 'duplicate' END) AS outcome
  FROM labelled l LEFT JOIN fresh f ON l.email_id = f.email_id
)
SELECT CAST((CASE WHEN regexp_matches("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$') THEN CASE WHEN CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS INT) <= 23 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS INT) <= 59 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS INT) <= 59 THEN try(make_timestamp(CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 3) AS BIGINT), CAST(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 2))), 0) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 1) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS DOUBLE))) - to_seconds((CASE WHEN regexp_matches(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7), '^[+-]') THEN (CASE WHEN regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[1] = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[2:3] AS INT) * 3600 + CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[4:5] AS INT) * 60) ELSE 0 END)) END WHEN regexp_matches("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$') THEN CASE WHEN CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS INT) <= 23 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS INT) <= 59 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS INT) <= 59 THEN try(make_timestamp(CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 1) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 2) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 3) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS DOUBLE))) - to_seconds((CASE WHEN regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7) = 'Z' THEN 0 ELSE (CASE WHEN regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[1] = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[2:3] AS INT) * 3600 + CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[5:6] AS INT) * 60) END)) END WHEN regexp_matches("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$') THEN CASE WHEN CAST(0 AS INT) <= 23 AND CAST(0 AS INT) <= 59 AND CAST(0 AS INT) <= 59 THEN try(make_timestamp(CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 1) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 2) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 3) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS DOUBLE))) - to_seconds(0) END END) AS DATE) AS day, count(*) AS count FROM outcomes WHERE outcome = 'accepted' GROUP BY 1
