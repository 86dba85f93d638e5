SELECT id,
       coalesce(regexp_full_match(trim(phone), '1[0-9]{10}'), false) AS valid,
       CASE WHEN regexp_full_match(trim(phone), '1[0-9]{10}') THEN sha256('' || trim(phone)) END AS phone_key,
       CASE WHEN regexp_full_match(trim(phone), '1[0-9]{10}')
            THEN substr(trim(phone), 1, 3) || '****' || right(trim(phone), 4) END AS phone_mask
FROM app_users
