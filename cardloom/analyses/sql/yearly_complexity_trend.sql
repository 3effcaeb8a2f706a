-- Complexity year by year, with its median and a five-year trailing mean.
-- uses: card_design_features
SELECT DISTINCT
    first_printing_year,
    count(*) OVER own AS cards,
    count(*) OVER (ORDER BY first_printing_year) AS cards_to_date,
    avg(design_complexity_score) OVER own AS avg_complexity_score,
    median(design_complexity_score) OVER own AS median_complexity_score,
    avg(design_complexity_score) OVER (ORDER BY first_printing_year RANGE 4 PRECEDING)
        AS trailing_avg_complexity_score
FROM card_design_features
WHERE first_printing_year IS NOT NULL
WINDOW own AS (PARTITION BY first_printing_year)
