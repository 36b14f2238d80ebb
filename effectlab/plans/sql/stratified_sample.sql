-- 150 training rows in label proportions, drawn by seeded hash (seed 42), in a seeded order.
WITH rows AS (
  SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label
  FROM gene_pairs WHERE usage = 'Train'
),
counts AS (SELECT label, count(*) AS count FROM rows GROUP BY label),
ideal AS (
  SELECT label, count, CAST(count AS DOUBLE) / sum(count) OVER () * least(150, sum(count) OVER ()) AS ideal,
         least(150, sum(count) OVER ()) AS m
  FROM counts
),
based AS (SELECT *, CAST(floor(ideal) AS BIGINT) AS base FROM ideal),
quotas AS (
  SELECT label, base + CASE WHEN row_number() OVER (ORDER BY ideal - base DESC, count DESC, label ASC NULLS LAST)
                                 <= m - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM based
),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5(concat_ws(':', '42', id, pert, gene, label)), 1, 15))::BIGINT, id, pert, gene, label) AS k
  FROM rows r
),
chosen AS (SELECT r.id, r.pert, r.gene, r.label FROM ranked r JOIN quotas q ON r.label IS NOT DISTINCT FROM q.label
           WHERE r.k <= q.quota)
SELECT id, pert, gene, label,
       row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(':', '42:order', id, pert, gene, label)), 1, 15))::BIGINT, id, pert, gene, label) AS position
FROM chosen
