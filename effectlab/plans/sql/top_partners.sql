-- Ten best-scored partners of every gene of the pairs; genes without edges keep one empty row.
WITH genes AS (SELECT DISTINCT upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene FROM gene_pairs),
edges AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS gene, partner, max(coalesce(score, 0.0)) AS score
  FROM gene_interactions GROUP BY 1, 2
),
top AS (
  SELECT gene, CAST(row_number() OVER (PARTITION BY gene ORDER BY score DESC, partner) AS INTEGER) AS rank, partner, score
  FROM edges QUALIFY rank <= 10
)
SELECT g.gene, t.rank, t.partner, t.score FROM genes g LEFT JOIN top t USING (gene)
