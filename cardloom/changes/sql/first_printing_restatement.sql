-- The cards whose first printing changes when the set changes are applied.
-- uses: first_printings, merged_sets, year_eras
SELECT
    card_key,
    old.first_printing_set AS old_set,
    old.first_printing_date AS old_date,
    new.first_printing_set AS new_set,
    new.first_printing_date AS new_date,
    old_era.era_number <> new_era.era_number AS era_changed
FROM first_printings AS old
JOIN (WITH raw_sets AS (FROM merged_sets) FROM ({{first_printings}})) AS new USING (card_key)
JOIN year_eras old_era ON old_era.era_year IS NOT DISTINCT FROM year(old.first_printing_date)
JOIN year_eras new_era ON new_era.era_year IS NOT DISTINCT FROM year(new.first_printing_date)
WHERE old_set IS DISTINCT FROM new_set OR old_date IS DISTINCT FROM new_date
