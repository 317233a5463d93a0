-- convert_edge_list: DuckDB reference SQL over the input tables.
WITH edges AS (
  SELECT line_id, 'user' || t[1] AS "from", 'user' || t[2] AS "to"
  FROM (SELECT line_id, s, string_split_regex(s, '[\t-\r\x1C-\x1F\x85\p{Z}]+') AS t
        FROM (SELECT line_id, regexp_replace(line, '^[\t-\r\x1C-\x1F\x85\p{Z}]+|[\t-\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS s FROM edge_lines))
  WHERE s <> '' AND NOT starts_with(s, '#') AND len(t) = 2
)
SELECT line_id, "from", "to" FROM edges
