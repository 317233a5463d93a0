-- word_count_histogram: DuckDB reference SQL over the input tables.
WITH v AS (SELECT CAST(length(body) - length(replace(body, ' ', '')) + 1 AS INTEGER) AS x FROM email_store),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v HAVING count(*) > 0),
binned AS (
  SELECT CAST(CASE WHEN b.hi = b.lo THEN 0 ELSE least(49, floor((v.x - b.lo) * 50 / (b.hi - b.lo))) END AS INTEGER) AS bin,
         count(*) AS c
  FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * (b.hi - b.lo) / 50.0 AS bin_lo,
       b.lo + (g.bin + 1) * (b.hi - b.lo) / 50.0 AS bin_hi, coalesce(binned.c, 0) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(50)) g CROSS JOIN b LEFT JOIN binned ON g.bin = binned.bin
