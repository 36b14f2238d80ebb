-- Per pert: rows per label and the first thirty distinct genes of each label.
WITH rows AS (
  SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, usage
  FROM gene_pairs WHERE usage = 'Train'
),
valid AS (
  SELECT upper(regexp_replace(pert, '^\s+|\s+$', '', 'g')) AS pert, gene, label
  FROM rows WHERE label IN ('up', 'down', 'none')
),
counts AS (
  SELECT pert, count(*) FILTER (WHERE label = 'up') AS n_up, count(*) FILTER (WHERE label = 'down') AS n_down,
         count(*) FILTER (WHERE label = 'none') AS n_none
  FROM valid GROUP BY pert
),
genes AS (
  SELECT pert, label, gene FROM (SELECT DISTINCT pert, label, gene FROM valid)
  QUALIFY row_number() OVER (PARTITION BY pert, label ORDER BY gene) <= 30
),
lists AS (
  SELECT pert,
         coalesce(list_sort(list(gene) FILTER (WHERE label = 'up')), []) AS up_genes,
         coalesce(list_sort(list(gene) FILTER (WHERE label = 'down')), []) AS down_genes,
         coalesce(list_sort(list(gene) FILTER (WHERE label = 'none')), []) AS none_genes
  FROM genes GROUP BY pert
)
SELECT c.pert, n_up, n_down, n_none, up_genes, down_genes, none_genes FROM counts c JOIN lists USING (pert)
