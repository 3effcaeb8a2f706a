-- Each expansion and core set against the releases of the five years before it.
-- uses: set_design_profile
SELECT
    own.set_id,
    count(past.set_id) AS baseline_sets,
    CASE WHEN count(DISTINCT past.avg_mana_value) > 1 THEN
        (max(own.avg_mana_value) - avg(past.avg_mana_value)) / stddev_samp(past.avg_mana_value)
    END AS mana_z_score,
    CASE WHEN count(DISTINCT past.avg_complexity_score) > 1 THEN
        (max(own.avg_complexity_score) - avg(past.avg_complexity_score))
        / stddev_samp(past.avg_complexity_score)
    END AS complexity_z_score
FROM set_design_profile own
LEFT JOIN set_design_profile past ON own.release_date - past.release_date BETWEEN 1 AND 1826
WHERE own.release_date IS NOT NULL AND own.set_type IN ('expansion', 'core')
GROUP BY own.set_id
