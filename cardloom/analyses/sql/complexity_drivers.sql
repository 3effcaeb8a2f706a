-- Which card types carry the rise in complexity from era to era.
-- uses: era_cards
SELECT
    release_period,
    substr(flag, 4) AS card_type,
    count(*) AS cards,
    count(*) / era_size AS card_share,
    avg(text_tokens) AS avg_text_tokens,
    avg(rulings_count) AS avg_rulings_count,
    avg(design_complexity_score) AS avg_complexity_score,
    avg_complexity_score
        - lag(avg_complexity_score) OVER (PARTITION BY flag ORDER BY release_period)
        AS complexity_change
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY release_period) AS era_size,
        true NOT IN (
            is_creature, is_artifact, is_enchantment, is_instant, is_sorcery, is_land,
            is_planeswalker
        ) AS is_other
    FROM era_cards
)
UNPIVOT (has_type FOR flag IN (
    is_creature, is_artifact, is_enchantment, is_instant, is_sorcery, is_land, is_planeswalker,
    is_other
))
WHERE has_type
GROUP BY release_period, flag, era_size
