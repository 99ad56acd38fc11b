-- What reading back an archive of all pages gives: each payload is stored once, by its largest id.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
    -- Five hexadecimal digits make four base32 digits.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (('0x' || substr(digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) % 32 + 1
        ]
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id IS NOT DISTINCT FROM response_id, 'response', 'revisit') AS record_type,
    if(page_id IS NOT DISTINCT FROM response_id, NULL, response_id) AS refers_to
FROM payloads
