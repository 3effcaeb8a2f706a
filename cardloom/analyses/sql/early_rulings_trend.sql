-- Rulings per card in each era, in all and within the card's first year.
-- uses: era_cards
SELECT
    release_period,
    count(*) AS cards,
    avg(rulings_count) AS avg_rulings,
    avg(coalesce(len([
        ruling FOR ruling IN rulings
        IF regexp_full_match(ruling.date, '\d{4}-\d\d-\d\d') AND ruling.date >= '0001'
            AND try_cast(ruling.date AS DATE) - first_printing_date BETWEEN 0 AND 365
    ]), 0)) AS avg_early_rulings
FROM era_cards
JOIN (SELECT card_key, rulings FROM stage_cards) USING (card_key)
WHERE first_printing_date IS NOT NULL
GROUP BY release_period
