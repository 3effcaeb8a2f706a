"""Game constants used to define the model's columns."""

# The five colors and their codes in the source.
COLOR_CODES = {"white": "W", "blue": "U", "black": "B", "red": "R", "green": "G"}
COLORS = tuple(COLOR_CODES)
COLOR_FLAGS = {f"is_{color}": code for color, code in COLOR_CODES.items()}

# Card types with a flag column, and the subset that are permanents.
CARD_TYPES = (
    "creature",
    "artifact",
    "enchantment",
    "instant",
    "sorcery",
    "land",
    "planeswalker",
)
PERMANENT_TYPES = ("creature", "artifact", "enchantment", "land", "planeswalker")
TYPE_FLAGS = {f"is_{card_type}": card_type for card_type in CARD_TYPES}

# Maps each type kind to its array field on a face.
TYPE_LISTS = {"type": "types", "supertype": "supertypes", "subtype": "subtypes"}

# Legality statuses that count as playable, and formats with a flag column.
PLAYABLE_STATUSES = ("Legal", "Restricted")
FORMAT_FLAGS = {
    f"is_legal_{name}": name for name in ("commander", "legacy", "modern", "pauper")
}
