-- mail_dates: DuckDB reference SQL over the input tables.
SELECT email_id, t AS parsed_date, t IS NOT NULL AS date_ok
FROM (SELECT email_id, (CASE WHEN regexp_matches("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$') THEN CASE WHEN CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS INT) <= 23 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS INT) <= 59 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS INT) <= 59 THEN try(make_timestamp(CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 3) AS BIGINT), CAST(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 2))), 0) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 1) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS DOUBLE))) - to_seconds((CASE WHEN regexp_matches(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7), '^[+-]') THEN (CASE WHEN regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[1] = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[2:3] AS INT) * 3600 + CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(?:[A-Za-z]+,[\t-\r\x1C-\x1F\x85\p{Z}]*)?(\d{1,2})[\t-\r\x1C-\x1F\x85\p{Z}]+([A-Za-z]{3})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{4})[\t-\r\x1C-\x1F\x85\p{Z}]+(\d{2}):(\d{2}):(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*([+-]\d{4}|GMT|UTC|UT)(?:[\t-\r\x1C-\x1F\x85\p{Z}]*\([^)]*\))?[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[4:5] AS INT) * 60) ELSE 0 END)) END WHEN regexp_matches("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$') THEN CASE WHEN CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS INT) <= 23 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS INT) <= 59 AND CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS INT) <= 59 THEN try(make_timestamp(CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 1) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 2) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 3) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 4) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 5) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 6) AS DOUBLE))) - to_seconds((CASE WHEN regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7) = 'Z' THEN 0 ELSE (CASE WHEN regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[1] = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[2:3] AS INT) * 3600 + CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 7)[5:6] AS INT) * 60) END)) END WHEN regexp_matches("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$') THEN CASE WHEN CAST(0 AS INT) <= 23 AND CAST(0 AS INT) <= 59 AND CAST(0 AS INT) <= 59 THEN try(make_timestamp(CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 1) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 2) AS BIGINT), CAST(regexp_extract("date", '^[\t-\r\x1C-\x1F\x85\p{Z}]*(\d{4})-(\d{2})-(\d{2})[\t-\r\x1C-\x1F\x85\p{Z}]*$', 3) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS DOUBLE))) - to_seconds(0) END END) AS t FROM raw_emails)
