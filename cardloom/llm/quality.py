"""Document quality filtering based on line-level content classification.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate. It uses
both the line's features and the adjacent labels, so the same words can be content as a heading
between paragraphs but boilerplate in a menu.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, posexplode, xxhash64

from cardloom.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    list_offsets,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
    segment_sums,
    rolling_hashes,
)
from cardloom.llm.fitting import LinearChainCRF
from cardloom.llm.frames import apply_in_batches, sample_labelled_docs, sanitize_text

REPEAT_WINDOW = 8
STUB_WORDS = 4
BOILERPLATE_WORDS = 30
TRAINING_SEQUENCE_LENGTH = 32

# Common phrases in web page notices and navigation controls.
BOILERPLATE_PATTERN = (
    "all rights reserved|copyright|©|cookies|privacy policy|terms of (?:use|service)|javascript"
    "|sign (?:in|up)|log ?in|subscribe|newsletter|click here|read more|share (?:this|on)|follow us"
    "|powered by|skip to|back to top|advertisement|lorem ipsum"
)

# Line features and their weights before training. Positive weights favor the content label.
_PRIOR_WEIGHTS = {
    "constant": -1.0,
    "log_words": 1.5,
    "ends_sentence": 1.0,
    "repeats_a_line": -2.0,
    "is_stub": -2.5,
    "is_notice": -10.0,
    "short_words": 0.5,
    "overlong_words": -3.0,
    "symbols_per_word": -6.0,
    "marks_per_word": -3.0,
    "capitals": -3.0,
    "digits": -4.0,
    "words_in_repeats": -1.5,
    "doubled_words": -4.0,
}
PRIOR_MODEL = LinearChainCRF(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0, -2.0], [-2.0, 0]])
)

# Byte classes counted per line. "Inner" refers to UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "blank_or_inner": b" \t\n\v\f\r" + bytes(range(0x80, 0xC0)),
    "symbols": b"#*$%&|<>",
    "marks": b"!+/=@[\\]^_`{}~",
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
}
_BYTE_TO_CLASS = np.select(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
    range(len(_BYTE_CLASSES)),
    len(_BYTE_CLASSES),
)

_ASSESSMENT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, content_share double,
    is_content array<boolean>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


class _LineFeatures:
    """Per-line counts and features for a batch of texts. Blank lines have no features."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        self._lines = lines_by_text.flatten()
        self.offsets = list_offsets(lines_by_text)
        buffer = TextBuffer.of(self._lines)
        self._words = buffer.words()
        self.words = np.diff(self._words.offsets)
        self.has_words = self.words > 0
        self.chain_offsets = sizes_to_offsets(self.has_words)[self.offsets]

        n_classes = len(_BYTE_CLASSES) + 1
        bins = offsets_to_segment_ids(buffer.offsets) * n_classes + _BYTE_TO_CLASS.take(
            buffer.data
        )
        counts = np.bincount(bins, minlength=len(self._lines) * n_classes).reshape(
            -1, n_classes
        )
        self.bytes = dict(zip(_BYTE_CLASSES, counts.T))
        self.word_chars = np.diff(buffer.offsets) - self.bytes["blank_or_inner"]

        codes = self._lines.dictionary_encode().indices.to_numpy()
        self.repeats = (
            pd.Index(offsets_to_segment_ids(self.offsets) << 32 | codes).duplicated()
            & self.has_words
        )
        self.words_in_repeats = self._count(self._in_repeated_window())

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        return segment_sums(counts, self.offsets)

    def features(self) -> np.ndarray:
        hashes = self._words.hashes
        lengths = self._words.ends - self._words.starts
        repeats_previous = hashes == np.roll(hashes, 1)
        repeats_previous[self._words.offsets[:-1][self.has_words]] = False
        ends_sentence = np.asarray(
            pc.match_substring_regex(self._lines, r"""[.!?…。]["'”’)\s]*$""")
        )
        short_lines = pc.if_else(self.words <= BOILERPLATE_WORDS, self._lines, "")
        is_notice = pc.match_substring_regex(
            short_lines, rf"(?i)(?:^|\W)(?:{BOILERPLATE_PATTERN})(?:\W|$)"
        )
        n_words = np.maximum(self.words, 1)
        n_chars = np.maximum(self.word_chars, 1)
        ratios = {
            "short_words": self._count((lengths >= 2) & (lengths <= 3)) / n_words,
            "overlong_words": self._count(lengths > 30) / n_words,
            "symbols_per_word": np.minimum(self.bytes["symbols"] / n_words, 1),
            "marks_per_word": np.minimum(self.bytes["marks"] / n_words, 1),
            "capitals": self.bytes["capitals"] / n_chars,
            "digits": self.bytes["digits"] / n_chars,
            "words_in_repeats": self.words_in_repeats / n_words,
            "doubled_words": self._count(repeats_previous) / n_words,
        }
        # Weight ratios by line length so that short adjacent lines cannot outweigh a paragraph.
        log_words = np.log1p(self.words)
        features = {name: ratio * log_words for name, ratio in ratios.items()} | {
            "constant": np.ones(len(n_words)),
            "log_words": log_words,
            "ends_sentence": ends_sentence,
            "repeats_a_line": self.repeats,
            "is_stub": (self.words <= STUB_WORDS) & ~ends_sentence,
            "is_notice": np.asarray(is_notice),
        }
        return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])[
            self.has_words
        ]

    def _count(self, word_flags: np.ndarray) -> np.ndarray:
        return segment_sums(word_flags, self._words.offsets)

    def _in_repeated_window(self) -> np.ndarray:
        text_ids = offsets_to_segment_ids(self._words.offsets[self.offsets]).view(
            np.uint64
        )
        ngram_hashes = rolling_hashes(self._words.hashes, REPEAT_WINDOW)
        starts = np.flatnonzero(
            text_ids[: len(ngram_hashes)] == text_ids[REPEAT_WINDOW - 1 :]
        )
        repeat_starts = starts[
            pd.Index(ngram_hashes[starts] + GOLDEN_GAMMA * text_ids[starts]).duplicated(
                keep=False
            )
        ]
        in_repeat = np.zeros(len(text_ids), bool)
        for shift in range(REPEAT_WINDOW):
            in_repeat[repeat_starts + shift] = True
        return in_repeat


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 32_000,
) -> LinearChainCRF:
    """Train the line classifier on documents with a ``quality`` label (0 or 1) in ``labels``.

    Samples at most ``max_lines`` lines from ``max_documents`` documents by hash. Lines from
    high-quality documents are labelled as content, except for notices and consecutive stub lines.
    Training sequences cross passage boundaries so that they include label transitions. Returns
    ``PRIOR_MODEL`` unless the sample contains both high- and low-quality documents.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = _LineFeatures(texts)
        features = lines.features()
        vectors = to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(_PRIOR_WEIGHTS)
        )
        return to_list_array(vectors, lines.chain_offsets)

    line_features = apply_in_batches(
        extract_features, sanitize_text("text"), "array<array<double>>"
    )
    sample = (
        sample_labelled_docs(docs, labels, "quality", max_documents)
        .select("doc_id", "label", posexplode(line_features).alias("line", "features"))
        .orderBy(
            xxhash64("doc_id", floor(col("line") / TRAINING_SEQUENCE_LENGTH)),
            "line",
            "features",
        )
        .limit(max_lines)
        .toArrow()
    )
    sample = sample.slice(0, len(sample) - len(sample) % TRAINING_SEQUENCE_LENGTH)
    if len(sample["label"].unique()) < 2:
        return PRIOR_MODEL
    is_high_quality = sample["label"].to_numpy().reshape(-1, TRAINING_SEQUENCE_LENGTH)
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(*is_high_quality.shape, -1)
    )
    features_by_name = dict(zip(_PRIOR_WEIGHTS, np.moveaxis(features, -1, 0)))
    is_stub = np.pad(features_by_name["is_stub"] > 0, [(0, 0), (1, 1)])
    in_menu = is_stub[:, 1:-1] & (is_stub[:, :-2] | is_stub[:, 2:])
    is_content = is_high_quality & ~in_menu & (features_by_name["is_notice"] == 0)
    return PRIOR_MODEL.fitted(features, is_content.astype(int))


def assess_quality(
    text: Column | str,
    model: LinearChainCRF = PRIOR_MODEL,
    rules: QualityRules = QualityRules(),
) -> Column:
    """Return a struct with the ``kept`` flag and the quality metrics for a text.

    - ``n_words``, ``word_chars``: number of words, and of code points in those words.
    - ``n_symbols``: number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an 8-gram that repeats within the text.
    - ``base_failed``: whether the text has too few words or too many in repeated 8-grams.
    - ``is_content``: per-line labels; false for blank lines.
    - ``content_share``: fraction of ``word_chars`` in content lines.

    A text is kept if it passes the base rules and meets the minimum content share. Null or empty
    text has zero counts and a share of 0, and is not kept.
    """

    def assess_batch(texts: pa.Array) -> pa.Array:
        lines = _LineFeatures(texts)
        is_content = np.zeros(len(lines.words), bool)
        is_content[lines.has_words] = model.decode(
            lines.features(), lines.chain_offsets
        )
        n_words = lines.per_text(lines.words)
        n_chars = lines.per_text(lines.word_chars)
        n_repeat_words = lines.per_text(lines.words_in_repeats)
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        content_share = lines.per_text(lines.word_chars * is_content) / np.maximum(
            n_chars, 1
        )
        return to_struct_array(
            n_words=n_words,
            word_chars=n_chars,
            n_symbols=lines.per_text(lines.bytes["symbols"]),
            n_dup_lines=lines.per_text(lines.repeats),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= rules.min_content_share),
            content_share=content_share,
            is_content=to_list_array(is_content, lines.offsets),
        )

    return apply_in_batches(assess_batch, sanitize_text(text), _ASSESSMENT_SCHEMA)
