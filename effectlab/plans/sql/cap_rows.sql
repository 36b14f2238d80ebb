-- The first 500 rows of each usage by id, then label with nulls first.
SELECT usage, row_number() OVER (PARTITION BY usage ORDER BY id, label NULLS FIRST, pert NULLS FIRST, gene NULLS FIRST) AS position,
       id, pert, gene, label
FROM (SELECT DISTINCT id, pert, gene, label, usage FROM gene_pairs)
QUALIFY position <= 500
