-- One chosen reply per number key: the latest usable 200, else the latest reply.
WITH keyed AS (
    SELECT r.*,
           CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11
                     AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '1')
                THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2)
                ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_key,
           coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false)
               AS usable
    FROM phone_replies r
), chosen AS (
    SELECT DISTINCT ON (phone_key) phone_key, reply_id, http_status, fetched_at, usable, body
    FROM keyed
    WHERE phone_key <> ''
    ORDER BY phone_key, usable DESC, fetched_at DESC, reply_id DESC
)
-- result
SELECT phone_key, reply_id, http_status, fetched_at, usable FROM chosen
