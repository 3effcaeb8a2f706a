-- Write the warehouse and publish it; the number of rows of each view.
-- uses: build_warehouse_layer, creature_design_features, color_mechanics, set_design_profile
SELECT 'core.' || table_name AS view_name, row_count FROM build_warehouse_layer
UNION ALL
SELECT 'analytics.v_card_design_features', count(*) FROM card_design_features
UNION ALL
SELECT 'analytics.v_creature_design_features', count(*) FROM creature_design_features
UNION ALL
SELECT 'analytics.v_color_mechanics', count(*) FROM color_mechanics
UNION ALL
SELECT 'analytics.v_set_design_profile', count(*) FROM set_design_profile
