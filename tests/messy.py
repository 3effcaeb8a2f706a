"""Generate a small synthetic catalog with occasional edge-case values in nearly every field."""

import json
import lzma
import random

from cardloom.sources.schemas import SET_DOCUMENT_NAMES
from tests.made_up import make_archive, card, raw_set, set_change, upsert

CODES = [f"S{number:02}" for number in range(40)] + [
    "UNH",
    "UST",
    "PMEI",
    "s01",
    "Ü",
    "",
]
UNKNOWN_CODES = ["NEW1", "NEW2", "S01 "]
STATS = [
    "0",
    "1",
    "2",
    "2",
    "3",
    "3",
    "4",
    "*",
    "1+*",
    ".5",
    "+1",
    " 2 ",
    "1e1",
    "1d",
    "NaN",
    "",
]
DATES = [
    "TBA",
    "",
    "2001-02-30",
    "2001-2-3",
    "2001-02-03 ",
    "2001-02-03T00:00",
    "0000-01-01",
    None,
]
SIZES = [
    "120",
    "120.0",
    " 120 ",
    "1.2e2",
    "-0",
    "120.5",
    "1,200",
    "120d",
    "",
    "9" * 19,
    None,
]
KEYWORDS = ["Soar"] * 3 + [
    "Dig",
    "Dig",
    "Hum",
    "soar",
    "Soar ",
    "Élan",
    "😀",
    "～",
    "",
    None,
]
TYPES = ["Creature"] * 6 + [
    "creature",
    "Artifact",
    "Enchantment",
    "Instant",
    "SORCERY",
    "Land",
]
TEXTS = [
    "Draw a card.",
    "When {} arrives, draw a card.",
    ' Say "{}", then\\rest.\r\nRest\tagain. ',
    "One\u00a0two\u3000three\x1cfour\u200bfive\x85six 😀",
    "\r",
    "",
    None,
]
NAMES = [
    "Ann's Map",
    "10,000 Bées",
    "ÆRIE",
    "Straße",
    "Cafe\u0301",
    "İz",
    "1,2,3",
    "終",
    "-",
    "a|b",
]


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for each source table, keyed by table name."""
    rng = random.Random(seed)
    keys = [
        f"{name}{sep}{n}" for n in range(30) for name in NAMES for sep in (" ", "-")
    ] + NAMES
    cards = [
        card(key) | {"source_file": key[-1], "faces": _random_faces(rng, key)}
        for key in keys
    ]
    sets = [
        _random_set(rng, code) | {"total_set_size": rng.choice([9, None])}
        for code in CODES
    ]
    feed_keys = [*keys[:60], *[keys[0]] * 40, "New", "Newer", None]
    card_feed = [
        _random_card_change(rng, feed_id, rng.choice(feed_keys))
        for feed_id in range(300)
    ]
    set_feed = [
        set_change(feed_id, None, _random_hour(rng))
        | _random_set(rng, rng.choice([*CODES[:12], *UNKNOWN_CODES, "", None]))
        | {"total_set_size": SIZES[feed_id % len(SIZES)]}
        for feed_id in range(40)
    ]
    return {
        "raw_cards": cards,
        "raw_sets": sets + sets[:5],
        "card_feed": card_feed + card_feed[::7],
        "set_feed": set_feed + set_feed[::7],
        "source_archives": _random_archives(rng, cards, sets),
    }


def _random_hour(rng: random.Random) -> float:
    """Return an hour offset on a day boundary or a few seconds before one.

    Using whole days produces tied timestamps and timestamps exactly a week apart.
    """
    return 24 * rng.randrange(30) - rng.choice([0, 0, 0.001, 0.002, 0.003])


def _random_set(rng: random.Random, code: str | None) -> dict:
    return raw_set(
        code,
        (
            f"{rng.randrange(1990, 2027)}-06-01"
            if rng.random() < 0.8
            else rng.choice(DATES)
        ),
        name=rng.choice(["Alpha", "Beta", "Élan", "", None]),
        parent_code=rng.choice([rng.choice(CODES)] * 4 + [None, None, "GONE", code]),
        block=rng.choice(["First", None]),
        set_type=rng.choice(
            ["expansion"] * 6 + ["core", "core", "Core", "TOKEN", "box", None]
        ),
        is_online_only=rng.choice([False] * 6 + [None] * 6 + [True]),
    )


def _random_faces(rng: random.Random, key: str | None) -> list | None:
    count = rng.choice([1] * 20 + [2, 2, 2, 3, 0, None])
    if count is None:
        return None
    return [
        _random_face(rng, key) if rng.random() < 0.95 else None for _ in range(count)
    ]


def _random_face(rng: random.Random, key: str | None) -> dict:
    def random_list(values: list, max_size: int) -> list:
        return rng.choices(values, k=rng.randint(0, max_size))

    def rarely(value, default=None):
        return value if rng.random() < 0.03 else default

    formats = ["modern", "MODERN", "legacy", "commander", "pauper", "online", "legacy "]
    statuses = ["Legal"] * 6 + ["Restricted", "Banned", "legal", "Not Legal", None]
    printings = [
        random_list([*CODES, *UNKNOWN_CODES, None], 4),
        [*CODES[:3], "S00"],
        ["UNH"],
        CODES[:30],
    ]
    fields = {
        "name": rarely("", key),
        "faceName": rng.choice([None, None, "", "Back"]),
        "side": rng.choice([None, "a"]),
        "layout": rarely("Token", rng.choice(["normal", "normal", "token "])),
        "manaCost": rng.choice(["{2}", "{2}", "{2}", "{1}{G}", "{x}", ""]),
        "type": "Creature — Owl",
        "text": (text := rng.choice(TEXTS)) and text.format(key),
        "power": rng.choice(STATS),
        "toughness": rng.choice(STATS[:9]),
        "loyalty": rarely(rng.choice(STATS)),
        "defense": rarely("1e999"),
        "manaValue": rarely(rng.choice([0.5, -1.0, 1e30]), float(rng.randrange(6))),
        "faceManaValue": rng.choice([None, None, 0.0, 2.0, rarely(2.5)]),
        "edhrecRank": rng.randrange(3),
        "hasAlternativeDeckLimit": rarely(True),
        "isGameChanger": rarely(False),
        "isReserved": rarely(True),
        "isFunny": rarely(True, rarely(False)),
        "colors": random_list([*"WUBRGWUBRGRR", "w", None], 2),
        "colorIdentity": random_list([*"WUBRG", None], 2),
        "keywords": random_list(KEYWORDS, 4),
        "types": [
            *random_list([*TYPES, "Planeswalker", "Land ", None], 3),
            *rarely(["PLANE"], []),
        ],
        "supertypes": random_list(["Legendary", "Basic", "Creature", None], 1),
        "subtypes": random_list(
            ["Owl", "Owl", "legendary", "", None, rarely("Dungeon")], 2
        ),
        "printings": rng.choices(printings, weights=[80, 15, 3, 1])[0],
        "legalities": {name: rng.choice(statuses) for name in rng.sample(formats, 4)},
        "rulings": random_list(
            [{"date": "2020-01-01", "text": "Yes."}, {"text": "No."}, None], 3
        ),
    }
    return {name: rarely(None, value) for name, value in fields.items()}


def _random_card_change(rng: random.Random, feed_id: int, key: str | None) -> dict:
    faces = _random_faces(rng, key)
    if faces and faces[-1] and rng.random() < 0.2:
        faces[-1] |= rng.choice(
            [{"Name": None}, {"art": {"by": "X"}}, {"art": [1], "foil": True}]
        )
    text = json.dumps(faces, ensure_ascii=rng.random() < 0.5)
    malformed = [
        text[:-1],
        text + "]",
        text + text,
        text[1:-1],
        "[1]",
        "[[]]",
        '[""]',
        "",
        None,
    ]
    text = rng.choice(malformed) if rng.random() < 0.15 else text
    kind = rng.choice(["upsert"] * 15 + ["delete", "delete", "Upsert", None])
    late_hours = rng.choice([0, 24, 24.001, 400])
    return upsert(feed_id, key, _random_hour(rng), text, late_hours) | {
        "change_kind": kind
    }


def _random_archives(
    rng: random.Random, cards: list[dict], sets: list[dict]
) -> list[dict]:
    def sample_cards() -> dict:
        existing = {row["card_key"]: row["faces"] for row in rng.sample(cards[:80], 25)}
        return existing | {
            key: _random_faces(rng, key)
            for key in [*list(existing)[:8], "New", "meta "]
        }

    def sample_sets() -> list:
        rows = [
            *rng.sample(sets, 30),
            *(_random_set(rng, code) for code in ("S00", "S00", None)),
        ]
        return [
            None,
            *({SET_DOCUMENT_NAMES[name]: row[name] for name in row} for row in rows),
        ]

    meta = {"date": "2026-01-05", "version": None}
    valid_json = json.dumps({"meta": meta, "data": sample_cards()}).encode()
    malformed_texts = [
        valid_json[:-1],
        valid_json + b"{}",
        b"3",
        b"[NaN]",
        b"[\xff]",
        b"",
    ]
    corrupt_contents = [None, b"", lzma.compress(b"[")[:-4], valid_json]
    cases = [
        ("cards", valid_json, {}),
        ("cards", valid_json, {}),
        (
            "cards",
            json.dumps(sample_cards(), indent=2, ensure_ascii=False).encode(),
            {},
        ),
        (
            "cards",
            {"before": [], "data": sample_cards() | {"data": []}, "meta": meta},
            {},
        ),
        ("sets", {"meta": None, "data": sample_sets()}, {}),
        ("sets", sample_sets(), {}),
        ("Cards", valid_json, {}),
        *(
            ("cards", document, {})
            for document in ({}, {"data": {}}, {"data": None, "A": []}, sample_sets())
        ),
        *(
            ("sets", document, {})
            for document in ([], {"data": {"A": {}}}, {"code": "A"})
        ),
        *(("cards", text, {}) for text in malformed_texts),
        *(("cards", None, {"content": content}) for content in corrupt_contents),
        *(
            ("sets", [{"code": "LOST"}], {"sidecar": sidecar})
            for sidecar in (None, " \n", "ab12")
        ),
    ]
    return [
        make_archive(archive_id, *case[:2], **case[2])
        for archive_id, case in enumerate(cases)
    ]
