-- The string blobId of a 200 metadata response that is a JSON object, else null.
WITH polls AS (SELECT DISTINCT ON (poll_id) poll_id, data_id, poll_seq, meta_status, meta_body FROM feed_polls)
SELECT poll_id, data_id, poll_seq,
  CASE WHEN meta_status = 200 AND json_valid(meta_body) AND json_type(meta_body) = 'OBJECT'
            AND json_type(meta_body, '$.blobId') = 'VARCHAR'
       THEN json_extract_string(meta_body, '$.blobId') END AS blob_id
FROM polls
