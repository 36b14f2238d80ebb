-- Per run: readable successful responses (each stored response once) with the total, mean and largest
-- prompt, completion, reasoning and total token counts; a missing count is 0.
WITH once AS (SELECT * FROM model_responses WHERE call_ok QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
readable AS (
  SELECT run_id, completion FROM once
  WHERE CASE WHEN coalesce(json_valid(completion), false) THEN json_type(completion) = 'OBJECT' ELSE false END
),
counts AS (
  SELECT run_id,
         coalesce(TRY_CAST(json_extract_string(completion, '$.usage.prompt_tokens') AS BIGINT), 0) AS prompt_tokens,
         coalesce(TRY_CAST(json_extract_string(completion, '$.usage.completion_tokens') AS BIGINT), 0) AS completion_tokens,
         coalesce(TRY_CAST(json_extract_string(completion, '$.usage.completion_tokens_details.reasoning_tokens') AS BIGINT),
                  TRY_CAST(json_extract_string(completion, '$.usage.reasoning_tokens') AS BIGINT), 0) AS reasoning_tokens,
         coalesce(TRY_CAST(json_extract_string(completion, '$.usage.total_tokens') AS BIGINT), 0) AS total_tokens
  FROM readable
)
SELECT run_id, count(*) AS responses,
       sum(prompt_tokens) AS sum_prompt_tokens, avg(prompt_tokens) AS mean_prompt_tokens,
       max(prompt_tokens) AS max_prompt_tokens,
       sum(completion_tokens) AS sum_completion_tokens, avg(completion_tokens) AS mean_completion_tokens,
       max(completion_tokens) AS max_completion_tokens,
       sum(reasoning_tokens) AS sum_reasoning_tokens, avg(reasoning_tokens) AS mean_reasoning_tokens,
       max(reasoning_tokens) AS max_reasoning_tokens,
       sum(total_tokens) AS sum_total_tokens, avg(total_tokens) AS mean_total_tokens,
       max(total_tokens) AS max_total_tokens
FROM counts GROUP BY run_id
