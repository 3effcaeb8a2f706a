-- One row per profiled set and design metric.
-- uses: set_design_profile
SELECT set_id, metric, value
FROM set_design_profile
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    avg_mana_value, avg_complexity_score, creature_type_share, artifact_type_share,
    enchantment_type_share, instant_type_share, sorcery_type_share, land_type_share,
    colorless_proportion, mono_card_proportion, multi_card_proportion
))
