-- One prompt per test question and accepted template; leftover marks unfilled markers.
WITH questions AS (
  SELECT id, min({'pert': pert, 'gene': gene}).pert AS pert, min({'pert': pert, 'gene': gene}).gene AS gene
  FROM gene_pairs WHERE usage IN ('Public', 'Private') GROUP BY id
),
rendered AS (SELECT q.id, t.template_id, CASE
    WHEN t.dialect = 'format' AND strpos(replace(t.body, '{{', chr(1)), '{pert}') > 0
                              AND strpos(replace(t.body, '{{', chr(1)), '{gene}') > 0 THEN
      replace(replace(replace(replace(replace(replace(replace(replace(replace(t.body, '{{', chr(1)), '}}', chr(2)),
        '{pert}', q.pert), '{gene}', q.gene), '{cell_desc}', ''), '{model_id}', q.id), '{examples}', ''),
        chr(1), '{'), chr(2), '}')
    WHEN t.dialect = 'marker' THEN replace(replace(replace(t.body, '{{PERT}}', q.pert), '{{GENE}}', q.gene), '{{FEWSHOT}}', '')
    WHEN t.dialect = 'fixed' THEN t.body || chr(10) || chr(10) || 'pert: ' || q.pert || chr(10) || 'gene: ' || q.gene
  END AS prompt FROM questions q CROSS JOIN prompt_templates t)
SELECT id, template_id, prompt, strpos(prompt, '<<') > 0 OR strpos(prompt, '{{') > 0 AS leftover
FROM rendered WHERE prompt IS NOT NULL
