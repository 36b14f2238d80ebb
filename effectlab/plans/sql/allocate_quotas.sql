-- 150 places shared among training labels by largest remainder.
WITH rows AS (
  SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label
  FROM gene_pairs WHERE usage = 'Train'
),
counts AS (SELECT label, count(*) AS count FROM rows GROUP BY label),
ideal AS (
  SELECT label, count,
         CAST(count AS DOUBLE) / sum(count) OVER () * least(150, sum(count) OVER ()) AS ideal,
         least(150, sum(count) OVER ()) AS m
  FROM counts
),
based AS (SELECT *, CAST(floor(ideal) AS BIGINT) AS base FROM ideal),
ranked AS (
  SELECT *, m - sum(base) OVER () AS leftover,
         row_number() OVER (ORDER BY ideal - base DESC, count DESC, label ASC NULLS LAST) AS r
  FROM based
)
SELECT label, count, ideal, base + CASE WHEN r <= leftover THEN 1 ELSE 0 END AS quota FROM ranked
