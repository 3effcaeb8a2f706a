-- Creature stats per mana in each era, overall and by color.
-- uses: creature_design_features, year_eras
SELECT
    release_period,
    round(avg(stat_efficiency) * 100) / 100 AS avg_stat_efficiency_all_creatures,
    round(avg(if(COLUMNS('^is_(white|blue|black|red|green)$'), stat_efficiency, NULL)) * 100) / 100
        AS "avg_stat_efficiency_\1",
    round(avg(if(is_colorless, stat_efficiency, NULL)) * 100) / 100 AS avg_stat_efficiency_colorless
FROM creature_design_features
JOIN year_eras ON era_year IS NOT DISTINCT FROM first_printing_year
WHERE NOT has_variable_mana_cost
GROUP BY release_period
