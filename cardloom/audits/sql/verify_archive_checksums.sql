-- Every archive's digest against the one in its checksum file.
SELECT
    archive_id,
    nullif(regexp_extract(sidecar, '[^\pZ\t-\r\x{85}\x1c-\x1f]+'), '') AS expected_sha256,
    sha256(content) AS actual_sha256,
    CASE
        WHEN content IS NULL THEN 'no_content'
        WHEN expected_sha256 IS NULL THEN 'no_sidecar'
        WHEN expected_sha256 = actual_sha256 THEN 'verified'
        ELSE 'mismatch'
    END AS status
FROM source_archives
