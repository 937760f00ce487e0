SELECT DISTINCT event_id,
       coalesce(regexp_matches(object_arn, '^arn:aws:s3:::[[:alnum:]-]*/'), false) AS is_valid,
       CASE WHEN is_valid THEN split_part(object_arn[14:], '/', 1) END AS bucket,
       object_arn[15 + length(bucket):] AS object_key,
       string_split(object_key, '/')[-1] AS file_name,
       CASE WHEN '.' IN file_name THEN regexp_extract(file_name, '(?s)^(.*)\.', 1) ELSE file_name END AS source
FROM arrival_event
