-- The warehouse faces: staged faces with numeric stats and flags.
-- uses: stage_faces
SELECT
    * EXCLUDE (stats),
    stats[1] AS power_num,
    stats[2] AS toughness_num,
    stats[3] AS loyalty_num,
    stats[4] AS defense_num,
    stats[1] / nullif(stats[2], 0) AS pt_ratio,
    power IS NOT NULL AND stats[1] IS NULL AS power_is_variable,
    toughness IS NOT NULL AND stats[2] IS NULL AS toughness_is_variable,
    loyalty IS NOT NULL AND stats[3] IS NULL AS loyalty_is_variable,
    regexp_matches(mana_cost, '[*xyzXYZ]') IS TRUE AS mana_cost_is_variable,
    coalesce(len(colors), 0) = 0 AS is_colorless,
    list_contains(colors, 'W') IS TRUE AS is_white,
    list_contains(colors, 'U') IS TRUE AS is_blue,
    list_contains(colors, 'B') IS TRUE AS is_black,
    list_contains(colors, 'R') IS TRUE AS is_red,
    list_contains(colors, 'G') IS TRUE AS is_green
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(stat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(stat AS DOUBLE)) THEN try_cast(stat AS DOUBLE)
            END
            FOR stat IN [power, toughness, loyalty, defense]
        ] AS stats
    FROM stage_faces
)
