-- One request per test question and seed.
WITH q AS (
  SELECT id, min({'pert': pert, 'gene': gene}) AS pg FROM gene_pairs WHERE usage IN ('Public', 'Private') GROUP BY id
)
SELECT id, pg.pert AS pert, pg.gene AS gene, CAST(s.seed AS INTEGER) AS seed
FROM q CROSS JOIN (VALUES (42), (43), (44)) AS s(seed)
