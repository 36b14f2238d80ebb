-- Per gene: training rows and every (pert, label) observed for it, sorted.
WITH rows AS (
  SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, usage
  FROM gene_pairs WHERE usage = 'Train'
)
SELECT upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene, count(*) AS n_rows,
       list_sort(list({'pert': pert, 'label': label})) AS effects
FROM rows WHERE label IN ('up', 'down', 'none') GROUP BY 1
