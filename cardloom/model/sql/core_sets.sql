-- The warehouse sets: each kept set once, however often the source repeats it.
-- uses: stage_sets
SELECT DISTINCT * FROM stage_sets
