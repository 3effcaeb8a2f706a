-- Write the filtered layer; the number of records per dataset and outcome.
-- uses: scope_cards, scope_sets
SELECT dataset, outcome, count(*) FILTER (outcome IN (verdict, 'total') AND verdict > '') AS records
FROM (
    SELECT 'cards' AS dataset, unnest([
        'total', 'kept', 'funny', 'nonstandard_layout', 'nonstandard_type', 'not_paper_playable',
        'from_unset'
    ]) AS outcome
    UNION ALL
    SELECT 'sets', unnest(['total', 'kept', 'not_paper_playable', 'manually_excluded'])
)
LEFT JOIN (
    SELECT 'cards' AS dataset, verdict FROM scope_cards
    UNION ALL
    SELECT 'sets', verdict FROM scope_sets
) USING (dataset)
GROUP BY dataset, outcome
