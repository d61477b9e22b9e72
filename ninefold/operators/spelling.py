"""Fuzzy-match names within an edit distance of two, without a cross join.

Each known name is split into short segments. Two edits affect at most two segments, so any name within
two edits still contains the three substrings around them. Both sides generate a hash signature for every
way of masking two segments, and are joined on it. No match within two edits is missed, and because nearly
the whole name must agree, a common word such as "County" does not produce false candidate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ninefold.operators.skew import prepare_for_skew_join

MAX_EDITS = 2

# Segments are two characters long, or longer if a name would otherwise exceed this many segments.
_MAX_SEGMENTS = 40

# Possible length changes of the first and second masked segments within two edits.
_SEGMENT_LENGTH_DELTAS = [
    (a, b) for a in range(-2, 3) for b in range(-2, 3) if abs(a) + abs(b) <= MAX_EDITS
]


def suggest_spellings(
    names: DataFrame, known_names: DataFrame, name_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the closest known name in the same group as ``suggestion``, along with its ``edit_distance``.

    ``names`` must be distinct. Case and surrounding spaces are ignored, and ties are broken
    lexicographically. Both columns are null if no known name is within `MAX_EDITS`.
    """
    normalized_name = F.lower(F.trim(name_col)).alias("text")
    candidates = (
        known_names.dropna(subset=name_col)
        .groupBy(*by, normalized_name)
        .agg(F.min(name_col).alias("suggestion"))
    )
    queries = names.select(*by, name_col, normalized_name)
    exact_matches = queries.join(candidates, [*by, "text"]).selectExpr(
        *by, name_col, "0 AS edit_distance", "suggestion"
    )

    # Signatures multiply the row count, so generate them only for unmatched names and the known names in their groups.
    unmatched = queries.join(candidates, [*by, "text"], "left_anti")
    if by:
        candidates = candidates.join(
            prepare_for_skew_join(unmatched.select(*by).distinct()),
            list(by),
            "left_semi",
        )
    index = _with_signatures(candidates, by, [(0, 0)]).selectExpr(
        *by, "signature", "text AS known_text", "suggestion"
    )
    probes = _with_signatures(unmatched, by, _SEGMENT_LENGTH_DELTAS)
    edit_distance = F.levenshtein("text", "known_text", MAX_EDITS).alias(
        "edit_distance"
    )
    # Force a sort-merge join: Spark estimates the index size from the names, and would broadcast far too many rows.
    best_matches = (
        probes.join(index.hint("merge"), ["signature", *by])
        .select(*by, name_col, edit_distance, "suggestion")
        .filter(F.col("edit_distance") >= 0)
        .unionByName(exact_matches)
        .groupBy(*by, name_col)
        .agg(F.min(F.struct("edit_distance", "suggestion")).alias("best"))
    )
    return names.join(best_matches, [*by, name_col], "left").select(
        *names.columns, "best.suggestion", "best.edit_distance"
    )


def _with_signatures(
    df: DataFrame, by: Sequence[str], length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode ``text`` into one ``signature`` row per pair of masked segments and entry in ``length_deltas``."""
    delta_structs = ", ".join(
        f"struct({first} AS first_growth, {second} AS second_growth)"
        for first, second in length_deltas
    )
    prefix_expr = "left(text, first * width)"
    middle_expr = "substr(text, (first + 1) * width + first_growth + 1, (second - first - 1) * width)"
    suffix_expr = "right(text, known_length - (second + 1) * width)"
    return (
        df.selectExpr("*", f"inline(array({delta_structs}))")
        .selectExpr("*", "length(text) - first_growth - second_growth AS known_length")
        .filter("known_length >= 0")
        .selectExpr(
            "*", f"int(greatest(2, ceil(known_length / {_MAX_SEGMENTS}))) AS width"
        )
        .selectExpr(
            "*",
            "explode(sequence(1, greatest(1, int(ceil(known_length / width)) - 1))) AS second",
        )
        .selectExpr("*", "explode(sequence(0, second - 1)) AS first")
        .selectExpr(
            "*",
            f"{prefix_expr} AS before",
            f"{middle_expr} AS between",
            f"{suffix_expr} AS after",
        )
        .withColumn(
            "signature",
            F.xxhash64(
                *by, "known_length", "first", "second", "before", "between", "after"
            ),
        )
        .select(*df.columns, "signature")
    )
