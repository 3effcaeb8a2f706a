"""Toxicity scoring with a learned lexicon and fuzzy matching for misspelled terms.

A hit is a word that matches a term exactly or approximately. Its strength measures how reliable
such hits were in the training data, and its context window indicates whether it is directed abuse
or only a quotation. A logistic model maps the sum of context-weighted strengths to a score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    expr,
    left,
    lit,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from cardloom.llm.arrays import (
    iter_slices,
    list_offsets,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
)
from cardloom.llm.fitting import fit_logistic, sigmoid
from cardloom.llm.frames import apply_in_batches, sample_labelled_docs, sanitize_text
from cardloom.llm.jaccard_join import SimilarityConfig
from cardloom.llm.lexicon import MAX_EDITS, MAX_TERM_LENGTH, STEM_WILDCARD, LexiconTrie
from cardloom.operators.aggregates import alias_columns
from cardloom.sources.scratch import ScratchSpace

BATCH_BYTES = 2**22

# Minimum document frequency for a word or stem to be tested, and minimum distinct words per stem.
MIN_OCCURRENCES = 3
STEM_LENGTHS = range(4, 9)
# Expected fraction of learned terms that are false positives.
FALSE_DISCOVERY_RATE = 0.1

# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Context cue words in English, French, German and Spanish.
SECOND_PERSON_CUES = (
    "you your yours yourself u ur tu toi vous du dich dir euch tú eres usted".split()
)
REPORTED_SPEECH_CUES = "said says called calls calling wrote quoted dit traité sagte nannte dijo llamó".split()
MENTION_CUES = (
    "quote word words term slur insult mot terme wort begriff palabra término".split()
)
NEGATION_CUES = "not never isn aren wasn pas jamais nicht kein keine nunca".split()
_QUOTE_MARK = "[\"'«»„“”‘’]"
_CLAUSE_END = rf"(?:[.,;!?…—–]|^-+)(?:[)\]]|{_QUOTE_MARK})*$"

# Prior probability that a text is toxic given an exact hit, and the prior's weight in documents.
# For a fuzzy match, the prior is discounted by the edit distance relative to the term length.
_PRIOR_CONFIDENCE = 0.9
_PRIOR_PSEUDOCOUNT = 1.0

_SCORE_SCHEMA = """score double, evidence double,
    hits array<struct<position bigint, word string, term string, edits bigint, aim double>>"""


@dataclass(frozen=True)
class ContextWeights:
    """Weights for the log odds that a hit is abusive: ``plain`` plus each cue in its window.

    Reported speech, mention and negation cues apply only within their clause; the last two also
    stop at a second-person cue. The ``addressed`` weight applies only if no mitigating cue does.
    """

    window: int = 6
    denial_window: int = 3
    quotation_window: int = 40
    plain: float = 2.5
    addressed: float = 1.5
    quoted: float = -5.0
    reported: float = -5.0
    denied: float = -5.0


class _Tokens:
    """Dictionary-encoded tokens for a batch of texts, with the words in each distinct token form.

    Tokens are split on whitespace and keep their punctuation. Words are lowercased, stripped of
    punctuation, and have leetspeak characters replaced with letters.
    """

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(pc.utf8_lower(texts), "\n")
        line_tokens = pc.utf8_split_whitespace(lines.flatten())
        encoded = line_tokens.flatten().dictionary_encode()
        self.forms = encoded.dictionary
        codes = encoded.indices.to_numpy()
        empty_positions = np.flatnonzero(codes == self.forms.index("").as_py())
        self.codes = np.delete(codes, empty_positions)
        starts = list_offsets(line_tokens)
        self._line_starts = starts - empty_positions.searchsorted(starts)
        self.offsets = self._line_starts[list_offsets(lines)]
        parts = pc.split_pattern_regex(self.forms, r"[^\p{L}\p{M}\p{N}*@$]+")
        words = normalized = pc.utf8_trim(parts.flatten(), "*@$")
        for symbol, letter in LEETSPEAK_MAP.items():
            normalized = pc.replace_substring(normalized, symbol, letter)
        encoded = pc.if_else(
            pc.utf8_is_digit(words), words, normalized
        ).dictionary_encode()
        self.words = encoded.dictionary
        self._word_codes = encoded.indices.to_numpy()
        self._form_offsets = list_offsets(parts)

    def texts_per_word(self) -> np.ndarray:
        """Return the document frequency of each word."""
        token_words = to_list_array(self._word_codes, self._form_offsets).take(
            self.codes
        )
        text_ids = offsets_to_segment_ids(list_offsets(token_words)[self.offsets])
        pairs = pd.unique(text_ids << 32 | token_words.flatten().to_numpy())
        return np.bincount(pairs % 2**32, minlength=len(self.words))

    def strongest_words(self, strengths: np.ndarray) -> np.ndarray:
        """Return the code of the highest-strength word in each token form."""
        order = np.lexsort(
            (-strengths[self._word_codes], offsets_to_segment_ids(self._form_offsets))
        )
        return self._word_codes[order[self._form_offsets[:-1]]]

    def places_of(self, words: Sequence[str]) -> np.ndarray:
        """Return the positions of tokens that contain any of ``words``."""
        is_listed = np.asarray(pc.is_in(self.words, pa.array(words, self.words.type)))
        cumulative_counts = sizes_to_offsets(is_listed[self._word_codes])[
            self._form_offsets
        ]
        return np.flatnonzero((np.diff(cumulative_counts) > 0)[self.codes])

    def places_matching(self, pattern: str) -> np.ndarray:
        """Return the positions of tokens that contain a match for ``pattern``."""
        return np.flatnonzero(
            np.asarray(pc.match_substring_regex(self.forms, pattern))[self.codes]
        )

    def clause_starts(self, speech_cues: np.ndarray) -> np.ndarray:
        """Return clause start positions, ignoring colons after the tokens at ``speech_cues``."""
        colons = np.setdiff1d(
            self.places_matching(":$"), speech_cues, assume_unique=True
        )
        ends = np.append(self.places_matching(_CLAUSE_END), colons)
        return np.sort(np.append(self._line_starts, ends + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with hit strengths by term and edit distance, and an allowlist of benign words."""

    lexicon: LexiconTrie
    strengths: np.ndarray
    harmless: pa.Array
    context: ContextWeights = ContextWeights()
    calibration: np.ndarray = field(default_factory=lambda: np.array([-4.0, 3.0, 2.0]))

    def score(self, text: Column | str) -> Column:
        """Return a struct column with a text's ``score`` (0 to 1), total ``evidence`` and ``hits``.

        Each hit has its token ``position``, the ``word``, the matched ``term``, the edit distance
        (``edits``) and the abuse probability (``aim``): near 1 for abuse, near 0 for a quotation.
        Only the text column is read. Null or empty text gets no hits and the lowest score.
        """
        return apply_in_batches(
            self.score_texts, sanitize_text(text), _SCORE_SCHEMA, BATCH_BYTES
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow array of texts, returning the same structs as ``score``."""
        features, evidence, hits = self._examine(texts)
        return to_struct_array(
            score=sigmoid(features @ self.calibration), evidence=evidence, hits=hits
        )

    def features(self, texts: pa.Array) -> pa.Array:
        """Return the calibration features: intercept, log evidence and log evidence density."""
        return pa.array(self._examine(texts)[0].tolist(), pa.list_(pa.float64()))

    def _examine(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        tokens = _Tokens(texts)
        term_ids, edits = self.lexicon.nearest(tokens.words)
        is_hit = (term_ids >= 0) & ~np.asarray(pc.is_in(tokens.words, self.harmless))
        strengths = np.zeros(len(term_ids))
        strengths[is_hit] = self.strengths[term_ids[is_hit], edits[is_hit]]

        word_ids = tokens.strongest_words(strengths)[tokens.codes]
        positions = np.flatnonzero(strengths[word_ids])
        word_ids = word_ids[positions]
        text_ids = tokens.offsets.searchsorted(positions, side="right") - 1
        abuse_probs = self._aims(tokens, positions, text_ids)
        hits = to_struct_array(
            position=positions - tokens.offsets[text_ids],
            word=tokens.words.take(word_ids),
            term=pa.array(self.lexicon.terms, pa.string()).take(term_ids[word_ids]),
            edits=edits[word_ids],
            aim=abuse_probs,
        )
        evidence = np.bincount(
            text_ids, strengths[word_ids] * abuse_probs, len(texts)
        ).astype(float)
        density = 100 * evidence / (np.diff(tokens.offsets) + 10)
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p(evidence), np.log1p(density)]
        )
        return (
            features,
            evidence,
            to_list_array(hits, positions.searchsorted(tokens.offsets)),
        )

    def _aims(
        self, tokens: _Tokens, positions: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Estimate the probability that each hit is abusive from nearby cues in the same text."""

        def distance_to_prev(cues: np.ndarray, side: str = "right") -> np.ndarray:
            prev_cue = np.append(-1, cues)[cues.searchsorted(positions, side)]
            return np.where(
                prev_cue >= tokens.offsets[text_ids], positions - prev_cue, np.inf
            )

        def distance_to_next(cues: np.ndarray) -> np.ndarray:
            next_cue = np.append(cues, len(tokens.codes))[cues.searchsorted(positions)]
            return np.where(
                next_cue < tokens.offsets[text_ids + 1], next_cue - positions, np.inf
            )

        weights = self.context
        open_quotes = tokens.places_matching(rf"^[(\[]*{_QUOTE_MARK}")
        close_quotes = tokens.places_matching(rf"{_QUOTE_MARK}[)\].,;:!?]*$")
        address_cues = tokens.places_of(SECOND_PERSON_CUES)
        speech_cues = tokens.places_of(REPORTED_SPEECH_CUES)
        clause_offset = distance_to_prev(tokens.clause_starts(speech_cues))
        max_lookback = np.minimum(clause_offset, distance_to_prev(address_cues))
        is_quoted = (
            distance_to_prev(open_quotes) < distance_to_prev(close_quotes, "left")
        ) & (
            np.maximum(distance_to_prev(open_quotes), distance_to_next(close_quotes))
            <= weights.quotation_window
        )
        is_addressed = (
            np.minimum(distance_to_prev(address_cues), distance_to_next(address_cues))
            <= weights.window
        )
        is_reported = distance_to_prev(speech_cues) <= clause_offset.clip(
            0, weights.window
        )
        is_reported |= distance_to_prev(
            tokens.places_of(MENTION_CUES)
        ) <= max_lookback.clip(0, weights.window)
        is_negated = distance_to_prev(
            tokens.places_of(NEGATION_CUES)
        ) <= max_lookback.clip(0, weights.denial_window)
        return sigmoid(
            weights.plain
            + weights.quoted * is_quoted
            + weights.reported * is_reported
            + weights.denied * is_negated
            + weights.addressed
            * (is_addressed & ~(is_quoted | is_reported | is_negated))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    context: ContextWeights = ContextWeights(),
    max_documents: int = 40_000,
    max_words: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label (0 or 1) in ``labels``.

    Up to ``max_documents`` are sampled by hash, and near-duplicates are dropped. The lexicon
    contains the lowercase ``known_terms`` and all words and stems found mostly in toxic texts.
    Benign words that resemble a term are allowlisted. Both lists are sent to every task, so an
    error is raised if either exceeds ``max_words``; neither is ever truncated.
    Without toxic examples or known terms, every text gets the same low score.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = sample_labelled_docs(docs, labels, "toxic", max_documents)
        sample = _drop_near_duplicates(examples, scratch)
        sum_exprs = {name: zeroifnull(F.sum(name)) for name in ("texts", "toxic")}
        vocabulary, totals = scratch.save_measured(
            sample.mapInArrow(
                _count_document_frequencies, "word string, texts bigint, toxic bigint"
            )
            .groupBy("word")
            .agg(*alias_columns(sum_exprs)),
            **sum_exprs,
        )
        base_rate = (totals["toxic"] + 1) / (totals["texts"] + 10)
        learned_terms = _select_significant_terms(
            vocabulary.unionByName(_count_stems(vocabulary)), base_rate, max_words
        )
        lexicon = LexiconTrie(list(dict.fromkeys([*known_terms, *learned_terms])))

        def find_nearest_terms(words: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(lexicon.nearest(words), ["term", "edits"])

        match = apply_in_batches(
            find_nearest_terms, col("word"), "term bigint, edits bigint"
        )
        matched_words = scratch.save(vocabulary.withColumn("match", match)).where(
            "match.term >= 0"
        )
        is_harmless = expr(f"texts >= {MIN_OCCURRENCES} AND 2 * toxic < texts")
        is_harmless &= ~col("word").isin(list(known_terms))
        allowlist = _collect_within_limit(
            matched_words.where(is_harmless).select("word"), max_words
        )
        model = ToxicityModel(
            lexicon,
            _estimate_hit_strengths(
                matched_words.where(~is_harmless), lexicon.terms, base_rate
            ),
            allowlist["word"].combine_chunks(),
            context,
        )
        return _calibrate(model, sample, max_documents)


def _collect_within_limit(words: DataFrame, limit: int) -> pa.Table:
    if len(rows := words.limit(limit + 1).toArrow()) > limit:
        raise ValueError(
            f"the model needs over {limit} words; raise max_words or use fewer texts"
        )
    return rows


def _drop_near_duplicates(examples: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Deduplicate by MinHash band so that copies of a toxic text don't make all its words terms."""
    texts = scratch.save(
        examples.groupBy(sanitize_text("text").alias("text"))
        .agg(F.max("label").alias("label"))
        .withColumn("number", xxhash64("text"))
        .withColumn(
            "keys",
            SimilarityConfig(recall=0.99, max_hashes=24).signature("text")["keys"],
        )
    )
    bands = texts.select("number", explode("keys").alias("key"))
    first_id = F.min("number").over(Window.partitionBy("key"))
    duplicates = (
        bands.withColumn("first", first_id).where("number > first").select("number")
    )
    return texts.join(broadcast(scratch.save(duplicates)), "number", "anti").select(
        "text", "label"
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of each word, per batch slice."""
    for batch in batches:
        for label in (False, True):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for tokens in map(_Tokens, iter_slices(texts, BATCH_BYTES)):
                doc_freq = tokens.texts_per_word()
                yield pa.record_batch(
                    {"word": tokens.words, "texts": doc_freq, "toxic": doc_freq * label}
                )


def _count_stems(vocabulary: DataFrame) -> DataFrame:
    """Aggregate counts by prefixes shared by several words, to group inflected forms."""
    length = explode(lit(list(STEM_LENGTHS))).alias("length")
    return (
        vocabulary.select("*", length)
        .where(F.length("word") >= col("length"))
        .groupBy(concat(left("word", "length"), lit(STEM_WILDCARD)).alias("word"))
        .agg(
            expr("sum(texts) AS texts"),
            expr("sum(toxic) AS toxic"),
            expr("count(1) AS n"),
        )
        .where(col("n") >= MIN_OCCURRENCES)
        .drop("n")
    )


def _select_significant_terms(
    counts: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return the words and stems significantly associated with toxicity, most significant first.

    Applies the Benjamini-Hochberg (1995) procedure to their binomial likelihood ratios.
    """
    toxic, texts = col("toxic"), col("texts")

    def log_ratio_term(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (texts * rate))).otherwise(0)

    log_ratio = log_ratio_term(toxic, base_rate) + log_ratio_term(
        texts - toxic, 1 - base_rate
    )
    eligible = counts.where(
        (texts >= MIN_OCCURRENCES) & F.length("word").between(2, MAX_TERM_LENGTH)
    )
    candidates = eligible.where(toxic / texts >= (1 + base_rate) / 2).withColumn(
        "log_ratio", log_ratio
    )
    ranked = _collect_within_limit(candidates, limit).sort_by(
        [("log_ratio", "descending"), ("word", "ascending")]
    )
    expected_false_positives = eligible.count() * np.exp(
        -ranked["log_ratio"].to_numpy()
    )
    significant = np.flatnonzero(
        expected_false_positives <= FALSE_DISCOVERY_RATE * np.arange(1, len(ranked) + 1)
    )
    return ranked["word"].to_pylist()[: significant.max(initial=-1) + 1]


def _estimate_hit_strengths(
    matches: DataFrame, terms: list[str], base_rate: float
) -> np.ndarray:
    """Estimate how strongly a hit indicates toxicity (0 to 1), by term and edit distance."""
    match_counts = (
        matches.groupBy("match.term", "match.edits").sum("texts", "toxic").toArrow()
    )
    term_ids, edits, *sums = (column.to_numpy() for column in match_counts.columns)
    texts, toxic = counts = np.zeros((2, len(terms), MAX_EDITS + 1))
    counts[:, term_ids, edits] = sums
    edit_ratio = np.outer([1 / len(term) for term in terms], range(MAX_EDITS + 1))
    posterior = (toxic + _PRIOR_CONFIDENCE * (1 - edit_ratio) * _PRIOR_PSEUDOCOUNT) / (
        texts + _PRIOR_PSEUDOCOUNT
    )
    return (np.maximum(posterior - base_rate, 0) / (1 - base_rate)) ** 2


def _calibrate(model: ToxicityModel, sample: DataFrame, limit: int) -> ToxicityModel:
    features = apply_in_batches(
        model.features, col("text"), "array<double>", BATCH_BYTES
    )
    featurized = sample.withColumns(
        {"order": xxhash64("text"), "features": features}
    ).drop("text")
    rows = featurized.orderBy("order").limit(limit).toArrow()
    matrix = (
        pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(model.calibration))
    )
    calibration = fit_logistic(matrix, rows["label"].to_numpy(), model.calibration)
    return replace(model, calibration=calibration)
