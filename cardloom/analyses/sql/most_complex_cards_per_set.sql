-- The three most complex cards of every set.
-- uses: set_pools
SELECT
    set_id,
    row_number() OVER (PARTITION BY set_id ORDER BY design_complexity_score DESC, card_key)
        AS complexity_rank,
    card_key,
    design_complexity_score
FROM set_pools
QUALIFY complexity_rank <= 3
