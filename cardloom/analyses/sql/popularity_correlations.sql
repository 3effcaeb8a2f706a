-- Spearman's correlation of each design feature with the popularity rank, per era.
-- uses: era_cards, core_cards
WITH pairs AS (
    SELECT
        release_period,
        edh_rec_rank,
        unnest(['text_tokens', 'rulings_count', 'keyword_count', 'color_count', 'mana_value',
            'printings_count', 'design_complexity_score']) AS feature,
        unnest([text_tokens, rulings_count, keyword_count, color_count, mana_value,
            printings_count, design_complexity_score]) AS amount
    FROM era_cards
    JOIN (SELECT card_key, edh_rec_rank, keyword_count FROM core_cards) USING (card_key)
    WHERE first_printing_date IS NOT NULL AND edh_rec_rank IS NOT NULL
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_amount + count(*) OVER by_amount) / 2 AS x,
        (rank() OVER by_popularity + count(*) OVER by_popularity) / 2 AS y
    FROM pairs
    WINDOW
        by_amount AS (PARTITION BY release_period, feature, amount IS NULL ORDER BY amount),
        by_popularity AS (
            PARTITION BY release_period, feature, amount IS NULL ORDER BY edh_rec_rank
        )
)
SELECT
    release_period,
    feature,
    count(amount) AS cards,
    nullif(corr(x, y) FILTER (amount IS NOT NULL), 'NaN'::DOUBLE) AS rank_correlation
FROM ranked
GROUP BY release_period, feature
