"""Document quality scoring with weak supervision, using only DataFrame functions.

Each rule votes GOOD, BAD or ABSTAIN. No labels are required: the label model learns vote weights
from rule agreement across the corpus, and any single rule can be outvoted.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from fraudloom.llm.text import WORD, count_matches, select_id_and_text, let, words
from fraudloom.sources.scratch import materialize

_WINDOW_WORDS = 3
_POSITION_BITS = 32


class QualityRule(NamedTuple):
    """Labeling function on a signal ratio: GOOD in `good`, BAD outside `tolerable`, else ABSTAIN."""

    ratio: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        ratio = F.expr(self.ratio)
        label = F.when(ratio.between(*self.good), GOOD).when(
            ~ratio.between(*self.tolerable), BAD
        )
        return label.otherwise(ABSTAIN)


RULES = {
    "symbols": QualityRule("try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    "letters": QualityRule("try_divide(n_letters, word_chars)", (0.92, 1), (0.87, 1)),
    "capitals": QualityRule("try_divide(n_capitals, n_letters)", (0, 0.1), (0, 0.3)),
    "letterless_words": QualityRule(
        "try_divide(n_letterless_words, n_words)", (0, 0.05), (0, 0.2)
    ),
    "mark_runs": QualityRule("try_divide(n_mark_runs, n_words)", (0, 0.02), (0, 0.1)),
    "word_length": QualityRule("try_divide(word_chars, n_words)", (4, 8), (3, 10)),
    "sentence_ends": QualityRule(
        "try_divide(n_sentence_ends, n_words)", (0.03, 0.25), (0.01, 0.4)
    ),
    "repeated_lines": QualityRule(
        "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)
    ),
    "repeated_phrases": QualityRule(
        "try_divide(n_repeat_words, n_words)", (0, 0.15), (0, 0.35)
    ),
    "vocabulary": QualityRule(
        "try_divide(n_distinct_words, sqrt(n_words))", (5, math.inf), (3, math.inf)
    ),
}


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items whose key is not unique. Sorting the items must also order them by key."""

    def find_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            prev_item = F.get(sorted_items, i - 1)
            next_item = F.get(sorted_items, i + 1)
            return (key(item) == key(next_item)) | (key(item) == key(prev_item))

        return F.filter(sorted_items, has_duplicate_key)

    return let(F.sort_array(items), find_duplicates)


def _count_repeated_window_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into a long (hash in the high bits, position in the low bits), so a cheap
    sort finds candidate duplicates. Only those are compared by text, to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            all_words[start + offset if offset else start]
            for offset in range(_WINDOW_WORDS)
        ]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    ngram_codes = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - _WINDOW_WORDS),
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS)
        + start,
    )
    candidates = _items_with_duplicate_key(
        ngram_codes, lambda code: F.shiftright(code, _POSITION_BITS)
    )
    repeated = _items_with_duplicate_key(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    covered = F.transform(
        repeated["start"], lambda pos: F.sequence(pos, pos + _WINDOW_WORDS - 1)
    )
    n_covered = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(all_words) >= _WINDOW_WORDS, n_covered).otherwise(0)


def quality_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the full-text counts used by the rules, all 0 if there are no words."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    parsed = select_id_and_text(docs).withColumns(
        {"words": words("text"), "lines": lines}
    )
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_matches("text", r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_window_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_letters": F.length("text")
        - F.length(F.regexp_replace("text", r"[\p{L}\p{M}]+", "")),
        "n_capitals": count_matches("text", r"\p{Lu}"),
        "n_letterless_words": count_matches(
            "text", r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)"
        ),
        "n_mark_runs": count_matches("text", r"[!?#*$%&|=_~]{2,}"),
        "n_sentence_ends": count_matches("text", r"[.!?](?!\S)"),
    }
    counts = [count.cast("long").alias(name) for name, count in signals.items()]
    return parsed.select("doc_id", *counts)


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's signals, `objections`, `quality` probability and `kept` flag.

    Text is read once and never shuffled. If every rule abstains, as on null or empty text, the row
    gets the corpus prior as its probability and is not kept. Duplicates and rows with a null id
    are scored and counted like any other row. `min_probability` is inclusive.
    """
    signals = materialize(quality_signals(docs))
    votes = [rule.vote() for rule in rules.values()]
    quality = fit_label_model(signals, votes).probability(votes)
    failed_rules = [F.when(vote == BAD, name) for name, vote in zip(rules, votes)]
    has_vote = F.exists(F.array(*votes), lambda vote: vote != ABSTAIN)
    scored = signals.withColumns(
        {"objections": F.array_compact(F.array(*failed_rules)), "quality": quality}
    )
    return scored.withColumn("kept", has_vote & (F.col("quality") >= min_probability))
