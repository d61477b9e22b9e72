"""Word, line and character counts as Spark column expressions that need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
EXCLAMATION_PATTERN = r"[!?]"


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def extract_lines(text: Column) -> Column:
    """Return the non-blank lines."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.array_join(F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0), "")
    ).cast("long")


def count_items(items: Column) -> Column:
    return F.size(items).cast("long")


def total_length(items: Column) -> Column:
    return F.length(F.array_join(items, "")).cast("long")


def count_duplicates(items: Column) -> Column:
    """Count the items that duplicate an earlier item."""
    return count_items(items) - F.size(F.array_distinct(items))


def sorted_ngrams(words: Column, n: int) -> Column:
    """Return every word n-gram with its ``start`` index, sorted so that equal n-grams are adjacent."""
    num_ngrams = F.greatest(F.size(words) - (n - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, offset + 1, num_ngrams) for offset in range(n))
    )
    starts = F.slice(F.sequence(F.lit(0), num_ngrams), 1, num_ngrams)
    return F.sort_array(F.arrays_zip(ngrams.alias("run"), starts.alias("start")))


def count_words_in_repeated_ngrams(ngrams: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    ``ngrams`` must be a precomputed `sorted_ngrams` column; an inline expression would be re-evaluated per n-gram.
    """

    def is_repeated(ngram: Column, index: Column) -> Column:
        return (ngram.run == F.get(ngrams, index - 1).run) | (
            ngram.run == F.get(ngrams, index + 1).run
        )

    repeated = F.filter(ngrams, is_repeated)
    word_positions = F.transform(
        repeated, lambda ngram: F.sequence(ngram.start, ngram.start + n - 1)
    )
    return count_items(F.array_distinct(F.flatten(word_positions)))
