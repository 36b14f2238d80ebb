-- Submitted rows projected to id and the two probabilities, values as stored.
SELECT row_id, run_id, id, prediction_up, prediction_down
FROM submission_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1
