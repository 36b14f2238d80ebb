-- Prompt size as floor(characters / 4) against the 4096-token budget.
WITH questions AS (
  SELECT id, min({'pert': pert, 'gene': gene}).pert AS pert, min({'pert': pert, 'gene': gene}).gene AS gene
  FROM gene_pairs WHERE usage IN ('Public', 'Private') GROUP BY id
),
rendered AS (SELECT q.id, CASE
    WHEN t.dialect = 'format' AND strpos(replace(t.body, '{{', chr(1)), '{pert}') > 0
                              AND strpos(replace(t.body, '{{', chr(1)), '{gene}') > 0 THEN
      replace(replace(replace(replace(replace(replace(replace(replace(replace(t.body, '{{', chr(1)), '}}', chr(2)),
        '{pert}', q.pert), '{gene}', q.gene), '{cell_desc}', ''), '{model_id}', q.id), '{examples}', ''),
        chr(1), '{'), chr(2), '}')
    WHEN t.dialect = 'marker' THEN replace(replace(replace(t.body, '{{PERT}}', q.pert), '{{GENE}}', q.gene), '{{FEWSHOT}}', '')
    WHEN t.dialect = 'fixed' THEN t.body || chr(10) || chr(10) || 'pert: ' || q.pert || chr(10) || 'gene: ' || q.gene
  END AS prompt FROM questions q CROSS JOIN prompt_templates t WHERE t.template_id = 1),
current AS (
  SELECT id, prompt FROM prompt_overrides
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, override_id DESC) = 1
),
resolved AS (
  SELECT q.id,
         CASE WHEN c.prompt IS NOT NULL AND regexp_replace(c.prompt, '^\s+|\s+$', '', 'g') <> '' THEN c.prompt
              ELSE r.prompt END AS prompt,
         CASE WHEN c.prompt IS NOT NULL AND regexp_replace(c.prompt, '^\s+|\s+$', '', 'g') <> '' THEN 'override'
              ELSE 'template' END AS source
  FROM questions q LEFT JOIN current c USING (id) LEFT JOIN rendered r USING (id)
)
SELECT id, CAST(floor(coalesce(length(prompt), 0) / 4) AS BIGINT) AS prompt_tokens,
       floor(coalesce(length(prompt), 0) / 4) > 4096 AS over_budget
FROM resolved
