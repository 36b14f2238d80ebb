-- Per seed 42, 43 and 44: two training rows of each label, in a seeded order.
WITH rows AS (
  SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label
  FROM gene_pairs WHERE usage = 'Train'
),
valid AS (SELECT * FROM rows WHERE label IN ('up', 'down', 'none')),
per_seed AS (SELECT CAST(s.seed AS INTEGER) AS seed, v.* FROM valid v CROSS JOIN (VALUES (42), (43), (44)) AS s(seed)),
picked AS (
  SELECT * FROM per_seed
  QUALIFY row_number() OVER (PARTITION BY seed, label
                             ORDER BY ('0x' || substr(md5(concat_ws(':', CAST(seed AS VARCHAR), id, pert, gene, label)), 1, 15))::BIGINT, id, pert, gene) <= 2
)
SELECT seed, CAST(row_number() OVER (PARTITION BY seed
                     ORDER BY ('0x' || substr(md5(concat_ws(':', CAST(seed AS VARCHAR) || ':order', id, pert, gene, label)), 1, 15))::BIGINT, id, label) AS INTEGER)
         AS position, id, pert, gene, label
FROM picked
