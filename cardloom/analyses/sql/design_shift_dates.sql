-- The date that best splits each design metric into a before and an after.
-- uses: card_design_features
WITH measured AS (
    SELECT
        first_printing_date AS day,
        unnest(['text_tokens', 'rulings_count', 'design_complexity_score', 'multicolored',
            'multiface']) AS metric,
        unnest([text_tokens, rulings_count, design_complexity_score, is_multi::BIGINT,
            (face_count > 1)::BIGINT]) AS amount
    FROM card_design_features
    WHERE day IS NOT NULL
)
SELECT
    metric,
    shift_date,
    count(*) FILTER (day < shift_date) AS cards_before,
    count(*) FILTER (day >= shift_date) AS cards_after,
    avg(amount) FILTER (day < shift_date) AS mean_before,
    avg(amount) FILTER (day >= shift_date) AS mean_after,
    1 - (cards_before * var_pop(amount) FILTER (day < shift_date)
        + cards_after * var_pop(amount) FILTER (day >= shift_date)
    ) / nullif(count(*) * var_pop(amount), 0) AS explained_share
FROM measured
JOIN (SELECT DISTINCT metric, day AS shift_date FROM measured) USING (metric)
GROUP BY metric, shift_date
HAVING cards_before > 0
QUALIFY row_number() OVER (
    PARTITION BY metric ORDER BY round(explained_share, 12) DESC, shift_date
) = 1
