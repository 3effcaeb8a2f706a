"""Secret scanning with a trigram index, using only built-in DataFrame functions.

Each rule's regex is compiled to a Boolean trigram query. The posting lists of those trigrams are
intersected, and the regex runs only on the resulting candidate documents. A rule with no required
trigrams falls back to a full scan.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cardloom.llm.frames import evaluate_once, pack_rows, unpacked, sanitize_text
from cardloom.llm.trigram_queries import TrigramQuery, build_trigram_query
from cardloom.sources.scratch import materialize

CHUNK_BYTES = 1024


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags ``pattern`` matches whose ``group`` has at least ``min_length`` characters.

    The pattern must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<=[a-z])://[^\s:/@]{1,128}:[^\s/@]{3,256}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index from lowercase byte ``trigram`` to each ``document`` containing it.

    If ``trigrams`` is omitted, all trigrams are indexed, so a saved index also works for new rules.
    """

    def explode_positions(column: str, step: int) -> Column:
        return explode(sequence(lit(1), F.length(column) - 2, lit(step)))

    # Split the text into chunks with a two-byte overlap to keep the position arrays small.
    postings = (
        docs.select(
            _document_key().alias("document"),
            lower(sanitize_text("text")).alias("text"),
        )
        .withColumn("text", concat("text", lit("\n\n\n")).cast("binary"))
        .withColumn("start", explode_positions("text", CHUNK_BYTES))
        .select(
            "document", substring("text", col("start"), CHUNK_BYTES + 2).alias("piece")
        )
        .withColumn("start", explode_positions("piece", 1))
        .select(
            "document",
            substring("piece", col("start"), 3).cast("string").alias("trigram"),
        )
    )
    if trigrams is not None:
        postings = postings.where(col("trigram").isin(sorted(trigrams)))
    return postings.select("trigram", "document").distinct()


def candidates(postings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each ``document`` that may match an indexed rule, with rule indices in ``rules``."""
    queries = _indexable_queries(rules)
    doc_trigrams = (
        postings.where(col("trigram").isin(sorted(_referenced_trigrams(rules))))
        .groupBy("document")
        .agg(collect_list("trigram").alias("held"))
    )
    hits = array(
        *(when(_query_predicate(query), idx) for idx, query in queries.items())
    )
    doc_rules = doc_trigrams.select(
        "document", array_compact(hits.cast("array<int>")).alias("rules")
    )
    return doc_rules.where(size("rules") > 0)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match in the text.

    Each rule finds its leftmost non-overlapping matches, then drops those that are too short.
    Offsets are zero-based code point positions, with an exclusive end. The array is sorted by
    start, then by rule. Pass ``postings`` to reuse a saved index of the same documents.

    Rows are processed independently, including duplicates and rows with a null ``doc_id``. Null or
    empty text yields an empty array.
    """
    if postings is None:
        postings = build_trigram_index(docs, _referenced_trigrams(rules))
    rows = pack_rows(docs, document=_document_key(), text=sanitize_text("text")).join(
        materialize(candidates(postings, rules)), "document", "left"
    )
    indexed = _indexable_queries(rules)
    spans_by_rule = [
        when(
            array_contains("rules", idx) | (idx not in indexed), _match_spans(rule, idx)
        )
        for idx, rule in enumerate(rules)
    ]
    spans = sort_array(flatten(array_compact(array(*spans_by_rule))))
    return unpacked(rows, secrets=transform(spans, lambda span: span.secret))


def _document_key() -> Column:
    """Hash a document to its index key. Collisions can add candidates but never drop them."""
    return xxhash64("doc_id", "text")


def _indexable_queries(rules: Sequence[SecretRule]) -> dict[int, TrigramQuery]:
    queries = enumerate(build_trigram_query(rule.pattern) for rule in rules)
    return {idx: query for idx, query in queries if query.mentioned()}


def _referenced_trigrams(rules: Sequence[SecretRule]) -> set[str]:
    return set().union(
        *(query.mentioned() for query in _indexable_queries(rules).values())
    )


def _query_predicate(query: TrigramQuery) -> Column:
    required = [array_contains("held", trigram) for trigram in sorted(query.trigrams)]
    return reduce(
        and_,
        required
        + [reduce(or_, map(_query_predicate, choice)) for choice in query.choices],
    )


def _match_spans(rule: SecretRule, rule_idx: int) -> Column:
    """Return a rule's match spans in ``text``, computed from cumulative match and gap lengths."""

    def get_lengths(group: int) -> Column:
        extracted = regexp_extract_all("text", lit(rule.pattern), group)
        return transform(extracted, lambda match: F.length(match))

    def build_span(match: Column) -> Column:
        start = (match.end - match.whole).alias("start")
        secret = struct(lit(rule.kind).alias("kind"), start, match.end.alias("end"))
        return struct(start, lit(rule_idx).alias("rule"), secret.alias("secret"))

    def locate_matches(match_lengths: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(match_lengths))
        steps = zip_with(
            gaps, match_lengths, lambda gap, length: F.length(gap) + length
        )
        matches = arrays_zip(
            match_lengths.alias("whole"),
            (get_lengths(rule.group) if rule.group else match_lengths).alias("group"),
            evaluate_once(steps, _prefix_sums).alias("end"),
        )
        valid_matches = F.filter(matches, lambda match: match.group >= rule.min_length)
        return when(size(match_lengths) > 0, transform(valid_matches, build_span))

    return evaluate_once(get_lengths(0), locate_matches)


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks because each append copies the array."""
    block_size = ceil(sqrt(size(steps))).cast("int")

    def scan_block(start: Column) -> Column:
        offset = aggregate(F.slice(steps, 1, start - 1), lit(0), lambda acc, x: acc + x)
        totals = aggregate(
            F.slice(steps, start, block_size),
            array(offset),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(totals, 2, block_size)

    return flatten(transform(sequence(lit(1), size(steps), block_size), scan_block))
