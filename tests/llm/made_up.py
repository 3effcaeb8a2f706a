"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardloom.llm.tables import DOCUMENTS_SCHEMA
from tests.made_up import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  spaces \t and\r\nline ends\x0b\x0c\x1c ",
    "Ünïcödé İstanbul ΟΔΟΣ ǅ é ﬁn    　 ▁mark▁ 日本語のテキスト 😀👩‍👩‍👧 \x00 �",
    "it's they'RE 12345 3.14 <s> </s> <unk> <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> </w>",
    "a" * 3000,
    "ab " * 2000,
]

# Names that the operators use for temporary columns, and names that need quoting.
CLASHING_NAMES = (
    *"row item document lines line firsts staying rules secrets digest keys size draw".split(),
    *(
        "weight",
        "rate",
        "copies",
        "copy",
        "n_removed",
        "_salt",
        "_salts",
        "a.b",
        "c `d`",
    ),
)


def random_sentence(rng: random.Random, n_words: int) -> str:
    """Generate a sentence of random pseudo-words mixed with common stop words."""
    syllables = "ba ce di fo gu ha ji ko lu me ni po qua re si tu ve wo".split()

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(random_word() for _ in range(n_words)).capitalize() + "."


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Return the text with ``n_changes`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Build a single-source documents DataFrame, numbered from 0 unless ``ids`` is given."""
    pairs = enumerate(texts) if ids is None else zip(ids, texts)
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with its name as its value."""
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
