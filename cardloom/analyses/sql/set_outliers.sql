-- The ten expansion and core sets that deviate most.
-- uses: set_deviation_scores
SELECT
    set_name,
    release_year,
    set_type,
    round(set_design_deviation_score * 100) / 100 AS set_design_deviation_score,
    round(COLUMNS('_z_score$') * 1000) / 1000
FROM set_deviation_scores
WHERE set_type IN ('expansion', 'core')
ORDER BY 4 DESC NULLS LAST, set_name, set_id
LIMIT 10
