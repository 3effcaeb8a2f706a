-- Each common mechanic's two leading colors and the gap between them.
-- uses: mechanic_color_shares
SELECT
    mechanic,
    max(color) FILTER (color_rank = 1) AS dominant_color,
    round(max(share) FILTER (color_rank = 1) * 1000) / 1000 AS dominant_concentration,
    max(color) FILTER (color_rank = 2) AS runner_up_color,
    round(max(share) FILTER (color_rank = 2) * 1000) / 1000 AS runner_up_concentration,
    round((dominant_concentration - runner_up_concentration) * 1000) / 1000 AS concentration_gap,
    sum(cards)::BIGINT AS mono_colored_cards_with_mechanic,
    max(all_cards) AS total_cards_with_mechanic
FROM mechanic_color_shares
JOIN (SELECT keyword AS mechanic, count(*) AS all_cards FROM stage_keywords GROUP BY ALL)
    USING (mechanic)
GROUP BY mechanic
