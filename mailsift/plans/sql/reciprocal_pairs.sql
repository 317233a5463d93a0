-- reciprocal_pairs: DuckDB reference SQL over the input tables.
WITH edges AS (
  SELECT line_id, 'user' || t[1] AS "from", 'user' || t[2] AS "to"
  FROM (SELECT line_id, s, string_split_regex(s, '[\t-\r\x1C-\x1F\x85\p{Z}]+') AS t
        FROM (SELECT line_id, regexp_replace(line, '^[\t-\r\x1C-\x1F\x85\p{Z}]+|[\t-\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS s FROM edge_lines))
  WHERE s <> '' AND NOT starts_with(s, '#') AND len(t) = 2
),
d AS (SELECT "from" AS a, "to" AS b, count(*) AS n FROM edges WHERE "from" <> "to" GROUP BY 1, 2)
SELECT x.a AS node_a, x.b AS node_b, x.n AS ab_edges, y.n AS ba_edges
FROM d x JOIN d y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
