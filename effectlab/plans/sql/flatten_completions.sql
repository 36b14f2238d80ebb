-- Content, reasoning and token counts of each successful call's first choice.
WITH once AS (SELECT * FROM model_responses WHERE call_ok QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
parsed AS (
  SELECT *, CASE WHEN coalesce(json_valid(completion), false) THEN json_type(completion) = 'OBJECT' ELSE false END AS parse_ok
  FROM once
),
guarded AS (SELECT * EXCLUDE (completion), CASE WHEN parse_ok THEN completion END AS completion FROM parsed),
fields AS (
  SELECT *,
         json_type(completion, '$.choices[0].message.content') AS ctype,
         json_extract(completion, '$.choices[0].message.content') AS cjson
  FROM guarded
)
SELECT response_id, run_id, id, seed, parse_ok,
       CASE WHEN NOT parse_ok THEN NULL
            WHEN ctype = 'ARRAY' THEN array_to_string(list_filter(list_transform(
                   CAST(cjson AS JSON[]), lambda p: coalesce(json_extract_string(p, '$.text'), json_extract_string(p, '$.content'))),
                   lambda t: t IS NOT NULL), chr(10))
            WHEN ctype IN ('NULL') OR ctype IS NULL THEN NULL
            WHEN ctype = 'VARCHAR' THEN json_extract_string(completion, '$.choices[0].message.content')
            ELSE CAST(cjson AS VARCHAR) END AS content,
       CASE WHEN parse_ok THEN coalesce(json_extract_string(completion, '$.choices[0].message.reasoning'),
                                         json_extract_string(completion, '$.choices[0].message.reasoning_content')) END
         AS reasoning,
       CASE WHEN parse_ok THEN coalesce(TRY_CAST(json_extract_string(completion, '$.usage.prompt_tokens') AS BIGINT), 0) END
         AS prompt_tokens,
       CASE WHEN parse_ok THEN coalesce(TRY_CAST(json_extract_string(completion, '$.usage.completion_tokens') AS BIGINT), 0) END
         AS completion_tokens,
       CASE WHEN parse_ok THEN coalesce(TRY_CAST(json_extract_string(completion, '$.usage.total_tokens') AS BIGINT), 0) END
         AS total_tokens,
       CASE WHEN parse_ok THEN coalesce(
              TRY_CAST(json_extract_string(completion, '$.usage.completion_tokens_details.reasoning_tokens') AS BIGINT),
              TRY_CAST(json_extract_string(completion, '$.usage.reasoning_tokens') AS BIGINT), 0) END AS reasoning_tokens,
       CASE WHEN parse_ok THEN coalesce(json_array_length(completion, '$.choices[0].logprobs.content') > 0, false) END
         AS has_logprobs
FROM fields
