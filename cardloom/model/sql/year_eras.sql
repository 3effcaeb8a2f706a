-- The era of every possible year and of no year.
SELECT
    era_year,
    if(era_year IS NULL, 7, least(greatest((era_year - 1986) // 5, 1), 7)) AS era_number,
    ['1993-1995', '1996-2000', '2001-2005', '2006-2010', '2011-2015', '2016-2020', '2021-Present']
        [era_number] AS release_period
FROM (SELECT unnest(list_append(range(1, 10000), NULL)) AS era_year)
