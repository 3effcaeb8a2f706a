-- The key of every row of the five staging tables.
-- uses: stage_cards, stage_faces, stage_keywords, stage_types, stage_sets
SELECT 'cards' AS table_name, [id] AS parts FROM stage_cards
UNION ALL
SELECT 'faces', [card_id, face_index::TEXT] FROM stage_faces
UNION ALL
SELECT 'keywords', [card_id, keyword] FROM stage_keywords
UNION ALL
SELECT 'types', [card_id, face_index::TEXT, type_kind, type] FROM stage_types
UNION ALL
SELECT 'sets', [id] FROM stage_sets
