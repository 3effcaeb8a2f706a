-- Every profiled set's deviation from the release norms.
-- uses: set_metric_baseline
WITH parts AS (
    SELECT
        set_id,
        regexp_extract(metric, '[a-z]+$') AS ending,
        if(count(z) = count(*), avg(z), NULL) AS part
    FROM (
        SELECT set_id, metric, abs(value - mean_value) / nullif(std_dev, 0) AS z
        FROM set_metric_values
        JOIN set_metric_baseline USING (metric)
    )
    GROUP BY ALL
)
SELECT
    set_id,
    set_name,
    release_year,
    set_type,
    if(count(part) = 4, sum(part), NULL) AS set_design_deviation_score,
    max(part) FILTER (ending = 'value') AS mana_cost_z_score,
    max(part) FILTER (ending = 'score') AS complexity_z_score,
    max(part) FILTER (ending = 'share') AS card_types_z_score,
    max(part) FILTER (ending = 'proportion') AS color_types_z_score
FROM parts
JOIN set_design_profile USING (set_id)
GROUP BY ALL
