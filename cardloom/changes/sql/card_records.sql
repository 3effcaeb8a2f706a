-- Each distinct card change with its status, its UTC day and, for an upsert, its faces.
SELECT
    *,
    make_timestamp(epoch_us(published_at))::DATE AS published_on,
    from_json(if(status = 'upsert', faces_json, NULL), '[{
        "name": "TEXT", "faceName": "TEXT", "side": "TEXT", "layout": "TEXT", "manaCost": "TEXT",
        "type": "TEXT", "text": "TEXT", "power": "TEXT", "toughness": "TEXT", "loyalty": "TEXT",
        "defense": "TEXT", "manaValue": "DOUBLE", "faceManaValue": "DOUBLE", "edhrecRank": "BIGINT",
        "hasAlternativeDeckLimit": "BOOLEAN", "isGameChanger": "BOOLEAN", "isReserved": "BOOLEAN",
        "isFunny": "BOOLEAN", "colors": ["TEXT"], "colorIdentity": ["TEXT"], "keywords": ["TEXT"],
        "types": ["TEXT"], "supertypes": ["TEXT"], "subtypes": ["TEXT"], "printings": ["TEXT"],
        "legalities": "MAP(TEXT, TEXT)", "rulings": [{"date": "TEXT", "text": "TEXT"}]
    }]') AS faces
FROM (
    SELECT DISTINCT
        *,
        if(json_valid(faces_json), faces_json, '0') AS valid_json,
        CASE
            WHEN card_key IS NULL THEN 'no_key'
            WHEN (change_kind IN ('upsert', 'delete')) IS NOT TRUE THEN 'bad_kind'
            WHEN change_kind = 'delete' THEN 'delete'
            WHEN json_type(valid_json) = 'ARRAY'
                AND list_has_all(['OBJECT', 'NULL'], json_type(valid_json, '$[*]')) THEN 'upsert'
            ELSE 'bad_json'
        END AS status
    FROM card_feed
)
