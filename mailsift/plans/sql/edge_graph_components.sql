-- edge_graph_components: DuckDB reference SQL over the input tables.
WITH RECURSIVE edges AS (
  SELECT line_id, 'user' || t[1] AS "from", 'user' || t[2] AS "to"
  FROM (SELECT line_id, s, string_split_regex(s, '[\t-\r\x1C-\x1F\x85\p{Z}]+') AS t
        FROM (SELECT line_id, regexp_replace(line, '^[\t-\r\x1C-\x1F\x85\p{Z}]+|[\t-\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS s FROM edge_lines))
  WHERE s <> '' AND NOT starts_with(s, '#') AND len(t) = 2
),
und AS (SELECT "from" AS a, "to" AS b FROM edges UNION SELECT "to", "from" FROM edges),
nodes AS (SELECT a AS node FROM und UNION SELECT b FROM und),
reach(node, r) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT reach.node, und.b FROM reach JOIN und ON reach.r = und.a
),
comp AS (SELECT node, min(r) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
