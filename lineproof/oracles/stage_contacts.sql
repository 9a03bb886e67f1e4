-- Staged contact rows: split names, canonical phone and screening status.
WITH raw AS (
    SELECT c.row_no, c.source_id, c.co_id, c.original_id, c.full_name, c.line AS typed,
           regexp_replace(c.line, '[^0-9]', '', 'g') AS digits,
           regexp_matches(c.line, '^\s*\+([^1]|$)') AS plus_foreign,
           regexp_matches(c.line, '[A-Za-z]') AS lettered
    FROM contact_rows c
), shaped AS (
    SELECT *,
           CASE WHEN lettered THEN regexp_replace(
                    translate(typed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                                     '2223334445556667777888999922233344455566677778889999'),
                    '[^0-9]', '', 'g')
                ELSE digits END AS work
    FROM raw
), kinds AS (
    SELECT *,
           regexp_matches(work, '^1?[2-9][0-9]{9}$') AS dom_shape,
           CASE WHEN length(work) = 11 THEN substr(work, 2) ELSE work END AS ten,
           CASE WHEN typed IS NULL OR digits = '' THEN 'none'
                WHEN plus_foreign OR starts_with(digits, '011') THEN 'foreign'
                WHEN lettered THEN 'lettered'
                WHEN regexp_matches(work, '^1?[2-9][0-9]{9}$') THEN 'domestic'
                ELSE 'other' END AS kind
    FROM shaped
), regioned AS (
    SELECT k.*, d.iso,
           substr(k.ten, 1, 3) || '-' || substr(k.ten, 4, 3) || '-' || substr(k.ten, 7, 4) AS nanp
    FROM kinds k
    LEFT JOIN dial_prefixes d
      ON k.kind IN ('lettered', 'domestic') AND k.dom_shape AND d.prefix = '1' || substr(k.ten, 1, 3)
), phoned AS (
    SELECT row_no, source_id, co_id, original_id, full_name, typed AS raw_line, iso AS dom_iso, kind,
           CASE WHEN kind = 'foreign' THEN CASE WHEN plus_foreign THEN digits ELSE substr(digits, 4) END END
               AS foreign_digits,
           CASE kind
               WHEN 'none' THEN NULL
               WHEN 'foreign' THEN '+' || CASE WHEN plus_foreign THEN digits ELSE substr(digits, 4) END
               WHEN 'lettered' THEN CASE WHEN dom_shape THEN '+1 ' || nanp ELSE work END
               WHEN 'domestic' THEN CASE WHEN iso IS NULL OR iso IN ('US', 'CA') THEN nanp ELSE '+1 ' || nanp END
               ELSE digits END AS line,
           CASE WHEN kind = 'domestic' AND iso IN ('US', 'CA') THEN 0
                WHEN kind = 'domestic' AND iso IS NULL THEN 23
                ELSE 24 END AS phone_status
    FROM regioned
), keyed AS (
    SELECT *,
           CASE WHEN length(regexp_replace(line, '[^0-9]', '', 'g')) = 11
                     AND starts_with(regexp_replace(line, '[^0-9]', '', 'g'), '1')
                THEN substr(regexp_replace(line, '[^0-9]', '', 'g'), 2)
                ELSE regexp_replace(line, '[^0-9]', '', 'g') END AS phone_key
    FROM phoned
), blocked AS (
    SELECT DISTINCT
           CASE WHEN length(regexp_replace(number, '[^0-9]', '', 'g')) = 11
                     AND starts_with(regexp_replace(number, '[^0-9]', '', 'g'), '1')
                THEN substr(regexp_replace(number, '[^0-9]', '', 'g'), 2)
                ELSE regexp_replace(number, '[^0-9]', '', 'g') END AS number_key
    FROM blocked_numbers
), flagged AS (
    SELECT k.*,
           (k.line IS NOT NULL AND k.phone_key <> '' AND k.phone_key IN (SELECT number_key FROM blocked)) AS listed,
           (k.line IS NOT NULL AND count(*) OVER (PARTITION BY k.source_id, k.line) > 1) AS dup,
           coalesce(j.mode, 0) AS mode
    FROM keyed k LEFT JOIN job_runs j ON j.source_id = k.source_id
), names1 AS (
    SELECT *, trim(regexp_replace(trim(regexp_replace(
                  regexp_replace(trim(regexp_replace(full_name, '\s+', ' ', 'g')), '"[^"]*"|\([^)]*\)', ' ', 'g'),
                  '\s+', ' ', 'g')), '\s+', ' ', 'g')) AS s2
    FROM flagged
), names2 AS (
    SELECT *,
           CASE WHEN strpos(s2, ',') = 0 THEN s2
                WHEN regexp_matches(substr(s2, strpos(s2, ',') + 1),
                                    '(?i)^[\s,]*((?:jr|sr|ii|iii|iv|phd|md|esq)\.?[\s,]*)*$')
                     THEN substr(s2, 1, strpos(s2, ',') - 1)
                ELSE concat_ws(' ', substr(s2, strpos(s2, ',') + 1), substr(s2, 1, strpos(s2, ',') - 1)) END AS s3
    FROM names1
), names3 AS (
    SELECT *,
           trim(regexp_replace(
               regexp_replace(
                   regexp_replace(trim(regexp_replace(replace(s3, ',', ' '), '\s+', ' ', 'g')),
                                  '(?i)^(?:(?:mr|mrs|ms|miss|dr|prof|rev|sir)\.?(?:\s+|$))+', ''),
                   '(?i)(?:(?:^|\s+)(?:jr|sr|ii|iii|iv|phd|md|esq)\.?)+$', ''),
               '\s+', ' ', 'g')) AS s4
    FROM names2
), names4 AS (
    SELECT *,
           CASE WHEN s4 IS NULL OR s4 = '' THEN NULL ELSE split_part(s4, ' ', 1) END AS first_name,
           CASE WHEN s4 IS NULL OR strpos(s4, ' ') = 0 THEN NULL
                ELSE regexp_extract(substr(s4, strpos(s4, ' ') + 1),
                                    '(?:^| )((?:(?i:van|von|der|den|de|la|le|da|di|du|del|dos) )*[^ ]+)$', 1)
           END AS last_name
    FROM names3
)
-- result
SELECT row_no, source_id, co_id, original_id, first_name, last_name, full_name, line,
       CAST(CASE WHEN mode = 0 AND listed THEN 2
                 WHEN dup THEN 3
                 ELSE phone_status END AS INTEGER) AS line_status
FROM names4
