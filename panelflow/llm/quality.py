"""Quality filtering with two fixed base rules and a decision list learned from labelled documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import (
    byte_slices,
    factorize,
    first_occurrence_mask,
    split_words,
)
from panelflow.llm.decision_lists import Rule, first_matching_rule, learn_rules

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
NEARBY_REPEAT_DISTANCE = 3

_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"[\p{P}\p{S}]",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_echoes",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_statistics(text: Column) -> Column:
    """Compute a struct of ``STATISTICS`` over the full text; all fields are 0 for null or blank text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words in any window of ``REPEAT_WINDOW``
    words that occurs more than once in the text. ``n_echoes`` counts words equal to one of the
    preceding ``NEARBY_REPEAT_DISTANCE`` words.
    """

    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in STATISTICS))
    def compute_text_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_statistics(texts[rows]) for rows in byte_slices(texts)]
        )

    return compute_text_statistics(text)


def quality_features(statistics: Column) -> dict[str, Column]:
    """Return the features available to rules, keyed by name: word count and length-independent ratios."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "echo_share": ratio("n_echoes", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": statistics["n_words"].cast("double"),
    }


def fails_base_rules(statistics: Column) -> Column:
    """Check whether a text is too short or too repetitive, regardless of the learned rules."""
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> list[Rule]:
    """Learn ordered rules to reject documents that pass the base rules but have ``quality`` 0.

    At most ``max_examples`` labels are sampled by a hash of ``doc_id``, which bounds both the broadcast
    size and the statistics collected to the driver. Null labels are ignored, and conflicting labels
    resolve to the lowest. Returns no rules unless both classes have examples.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    sample = (
        doc_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    with_statistics = labelled.select(
        "draw", "bad", text_statistics(F.col("text")).alias("statistics")
    )
    features = quality_features(F.col("statistics"))
    with_features = with_statistics.withColumns(
        features | {"usable": ~fails_base_rules(F.col("statistics"))}
    )
    examples = with_features.drop("statistics").dropDuplicates(["draw"]).toArrow()
    examples = examples.filter(examples["usable"]).sort_by("draw")
    return learn_rules(
        {name: examples[name].to_numpy() for name in features},
        examples["bad"].to_numpy(),
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``rejected_by`` for each row.

    ``rejected_by`` is the first matching learned rule. Null and empty texts fail the base rules.
    Rows are evaluated independently, including duplicates, and other columns are ignored.
    """
    statistics = F.col("statistics")
    return docs.select(
        "doc_id", text_statistics(F.col("text")).alias("statistics")
    ).select(
        "doc_id",
        "statistics.*",
        fails_base_rules(statistics).alias("base_failed"),
        _passes_quality_rules(statistics, rules).alias("kept"),
        first_matching_rule(rules, quality_features(statistics)).alias("rejected_by"),
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter to the rows that pass ``evaluate_quality``, preserving all columns and avoiding a shuffle."""
    return docs.filter(_passes_quality_rules(text_statistics(F.col("text")), rules))


def _passes_quality_rules(statistics: Column, rules: Sequence[Rule]) -> Column:
    return (
        ~fails_base_rules(statistics)
        & first_matching_rule(rules, quality_features(statistics)).isNull()
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    def sum_per_text(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    words, rows = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    per_text_codes = factorize(rows * len(vocabulary) + codes)
    statistics = {
        "n_words": sum_per_text(rows),
        "word_chars": sum_per_text(rows, pc.utf8_length(vocabulary).to_numpy()[codes]),
        "n_echoes": sum_per_text(rows[_nearby_repeat_mask(per_text_codes)]),
        "n_repeat_words": sum_per_text(rows[_repeated_window_mask(per_text_codes)]),
    }
    for name, pattern in _CHARACTER_CLASSES.items():
        statistics[name] = sum_per_text(
            rows, pc.count_substring_regex(vocabulary, pattern).to_numpy()[codes]
        )

    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_rows = pc.list_parent_indices(line_lists).to_numpy()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    is_first_occurrence = first_occurrence_mask(
        line_rows * len(lines) + factorize(lines)
    )
    statistics["n_lines"] = sum_per_text(line_rows[has_word])
    statistics["n_dup_lines"] = sum_per_text(line_rows[has_word & ~is_first_occurrence])
    return pa.StructArray.from_arrays(
        [pa.array(statistics[name]) for name in STATISTICS], STATISTICS
    )


def _nearby_repeat_mask(word_codes: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(word_codes), bool)
    for distance in range(1, NEARBY_REPEAT_DISTANCE + 1):
        is_repeat[distance:] |= word_codes[distance:] == word_codes[:-distance]
    return is_repeat


def _repeated_window_mask(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window.

    Texts share no word codes, so a window spanning two texts can never repeat.
    """
    windows, width = word_codes, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        windows = factorize(windows[:-step] * len(word_codes) + windows[step:])
        width += step
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
