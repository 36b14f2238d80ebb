-- The current override per question: latest written_at, then largest override_id.
SELECT id, prompt, written_at, override_id, count(*) OVER (PARTITION BY id) AS n_versions
FROM prompt_overrides
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, override_id DESC) = 1
