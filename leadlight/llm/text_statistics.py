"""Structural text statistics, computed with native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlight.functions.expressions import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# A word counts as repeated if it is in a window of this many words that recurs in the text.
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text; all are 0 for null or blank text.

    `word_chars` counts the code points in words, and `n_dup_lines` counts non-blank lines that
    repeat an earlier line. `n_repeat_words` includes the first occurrence of each repeated window.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW,
                evaluate_once(_window_hashes(words), _count_words_in_repeats),
            ).otherwise(0),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_statistics
    )


def _window_hashes(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )


def _count_words_in_repeats(hashes: Column) -> Column:
    """Sort the windows by hash to find duplicates, then count the words they cover."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(F.get(sorted_windows, i + step)["hash"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    windows = F.transform(
        hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    starts = evaluate_once(F.sort_array(windows), find_duplicate_starts)
    return F.when(has_duplicates, evaluate_once(starts, count_covered_words)).otherwise(
        0
    )
