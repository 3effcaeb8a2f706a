-- The creature view: faces with numeric stats, and their stats per mana.
-- uses: core_card_faces, stage_types, first_printings
SELECT
    card_key,
    card_id,
    face_index,
    name AS face_name,
    year(first_printing_date) AS first_printing_year,
    mana_value,
    power_num AS power,
    toughness_num AS toughness,
    pt_ratio,
    power_num + toughness_num AS stat_total,
    stat_total / mana_value AS stat_efficiency,
    mana_cost_is_variable AS has_variable_mana_cost,
    COLUMNS('^is_')
FROM core_card_faces
JOIN first_printings USING (card_key)
SEMI JOIN (FROM stage_types WHERE (type_kind, lower(type)) = ('type', 'creature'))
    USING (card_key, face_index)
WHERE stat_total IS NOT NULL AND mana_value > 0
