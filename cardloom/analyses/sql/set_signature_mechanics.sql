-- The three mechanics that each set uses most above the catalog's rate.
-- uses: set_pools
SELECT
    set_id,
    row_number() OVER (PARTITION BY set_id ORDER BY count(*) / overall DESC, count(*) DESC, keyword)
        AS signature_rank,
    keyword AS mechanic,
    count(*) AS cards,
    (count(*) / pool) / (overall / (SELECT count(*) FROM stage_cards)) AS lift
FROM (SELECT *, count(*) OVER (PARTITION BY set_id) AS pool FROM set_pools)
JOIN (SELECT *, count(*) OVER (PARTITION BY keyword) AS overall FROM stage_keywords)
    USING (card_key)
GROUP BY set_id, keyword, pool, overall
HAVING count(*) >= 3
QUALIFY signature_rank <= 3
