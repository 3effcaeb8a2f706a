-- Every set record with its reason for exclusion, or kept.
SELECT
    code,
    CASE
        WHEN code = 'PMEI' THEN 'manually_excluded'
        WHEN is_online_only
            OR lower(set_type) IN ('memorabilia', 'minigame', 'token')
            OR code IN (
                'PUNH', 'PUNK', 'PUST', 'SUNF', 'UGL', 'ULST', 'UND', 'UNF', 'UNH', 'UNK', 'UST'
            )
            THEN 'not_paper_playable'
        ELSE 'kept'
    END AS verdict
FROM raw_sets
