-- Distinct perts and genes on the training side, the test side, and both.
WITH sides AS (
  SELECT CASE WHEN usage = 'Train' THEN 'train' WHEN usage IN ('Public', 'Private') THEN 'test' END AS side,
         upper(regexp_replace(pert, '^\s+|\s+$', '', 'g')) AS pert,
         upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene
  FROM gene_pairs
),
keys AS (
  SELECT DISTINCT side, 'pert' AS kind, pert AS key FROM sides WHERE side IS NOT NULL
  UNION SELECT DISTINCT side, 'gene', gene FROM sides WHERE side IS NOT NULL
),
per_key AS (
  SELECT kind, key, bool_or(side = 'train') AS tr, bool_or(side = 'test') AS te FROM keys GROUP BY kind, key
)
SELECT kind, count(*) FILTER (WHERE tr) AS train_keys, count(*) FILTER (WHERE te) AS test_keys,
       count(*) FILTER (WHERE tr AND te) AS shared
FROM per_key GROUP BY kind
