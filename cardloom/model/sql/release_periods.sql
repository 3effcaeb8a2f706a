-- The era of every kept set, by the functions that ad hoc SQL uses too.
-- uses: core_sets, year_eras
SELECT id AS set_id, era_year AS release_year, release_period, era_number AS release_period_order
FROM core_sets
JOIN year_eras ON era_year IS NOT DISTINCT FROM year(release_date)
