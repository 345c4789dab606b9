"""Fuzzy-match each spelling to its most frequent variant without an all-pairs comparison within each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import skew_aware_join
from lotledger.operators.ranking import top_n_per_group
from lotledger.operators.sizing import repartition_for_compute
from lotledger.workspace import materialize

# Number of most frequent spellings per group to compare against first. An n-gram index search handles the rest.
LEADERS = 32

_NGRAM_LENGTHS = (2, 3, 4, 6)


def find_preferred_spellings(
    spellings: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return the ``(*keys, spelling, sale_count)`` rows whose ``preferred`` spelling differs from their own.

    The preferred spelling is the group's most frequent one within ``max_distance`` edits, with ties broken
    lexicographically. The result also includes the edit ``distance``. Matches are not applied transitively.

    A match among the group's top ``LEADERS`` spellings is final, because they outrank all others. Only spellings with
    no such match, which can occur only in a large group, fall back to the n-gram search.
    """
    spellings = materialize(spellings)
    top_spellings = (
        top_n_per_group(spellings, keys, [F.desc("sale_count"), "spelling"], LEADERS)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "spelling")))[
                "spelling"
            ].alias("leaders")
        )
        .filter(F.size("leaders") > 1)
    )
    top_matches = F.filter(
        "leaders", lambda candidate: _is_within_edit_distance(candidate, max_distance)
    )
    matched = materialize(
        skew_aware_join(spellings, materialize(top_spellings), keys)
        .withColumn("preferred", F.get(top_matches, 0))
        .drop("leaders")
    )

    unmatched = matched.filter(F.isnull("preferred")).drop("preferred")
    if not unmatched.isEmpty():
        matched = matched.unionByName(
            _match_by_ngrams(unmatched, spellings, keys, max_distance)
        )
    return matched.filter(F.col("preferred") != F.col("spelling")).withColumn(
        "distance", F.levenshtein("spelling", "preferred", max_distance)
    )


def _match_by_ngrams(
    unmatched: DataFrame, spellings: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Use an n-gram index to find the ``preferred`` spelling of ``unmatched`` rows that have a higher-ranked match.

    When a string is split into non-overlapping n-grams, each edit affects at most one. So among any
    ``max_distance + 1`` of them, one appears unchanged in each matching string, shifted by at most ``max_distance``
    (Qin et al., 2011). Each string is segmented in several ways, and probes the index with its rarest n-grams. These
    are as long as its distinctive substring allows, and avoid text shared by the whole group. Padding gives short
    strings enough n-grams without changing edit distances.
    """
    probe_count = max_distance + 1
    spelling_columns = [*keys, "spelling", "sale_count"]
    min_length = _NGRAM_LENGTHS[0] * probe_count
    length = F.length("spelling")
    width = F.col("width")
    start = F.col("start")

    def explode_ngrams(df: DataFrame, extra_padding: int) -> DataFrame:
        last_start = F.greatest(length, F.lit(min_length)) + extra_padding - width + 1
        with_widths = df.withColumn(
            "width", F.explode(F.lit(list(_NGRAM_LENGTHS)))
        ).filter(last_start >= 1)
        padded = F.concat("spelling", F.lit(" " * (min_length + extra_padding)))
        with_starts = with_widths.withColumn(
            "start", F.explode(F.sequence(F.lit(1), last_start))
        )
        return with_starts.withColumn("piece", F.substr(padded, start, width))

    candidates = skew_aware_join(
        spellings, materialize(unmatched.select(*keys).distinct()), keys, "left_semi"
    )
    rank = F.struct((-F.col("sale_count")).alias("rarity"), "spelling")
    entries = explode_ngrams(repartition_for_compute(candidates), max_distance).select(
        *keys, "piece", "start", rank.alias("candidate")
    )
    ngram_index = materialize(entries)
    frequencies = materialize(
        ngram_index.groupBy(*keys, "piece").agg(F.count("*").alias("frequency"))
    )

    query_ngrams = skew_aware_join(
        explode_ngrams(repartition_for_compute(unmatched), 0),
        frequencies,
        [*keys, "piece"],
    )
    rarest = F.slice(
        F.sort_array(F.collect_list(F.struct("frequency", "start", "piece"))),
        1,
        probe_count,
    )
    probe_sets = (
        query_ngrams.groupBy(*spelling_columns, width, start % width)
        .agg(rarest.alias("pieces"))
        .filter(F.size("pieces") == probe_count)
    )
    cost = F.aggregate(
        "pieces.frequency",
        F.lit(0).cast("long"),
        lambda total, frequency: total + frequency,
    )
    best_probe_sets = top_n_per_group(
        probe_sets.withColumn("cost", cost), spelling_columns, ["cost", "pieces"], 1
    )
    probes = (
        repartition_for_compute(
            materialize(best_probe_sets.select(*spelling_columns, F.inline("pieces")))
        )
        .withColumn(
            "shift", F.explode(F.lit(list(range(-max_distance, max_distance + 1))))
        )
        .withColumn("start", start + F.col("shift"))
    )

    candidate_spelling = F.col("candidate.spelling")
    min_edits = F.abs("shift") + F.abs(
        F.length(candidate_spelling) - length - F.col("shift")
    )
    return (
        skew_aware_join(
            probes, ngram_index, [*keys, "piece", "start"], spread_by=["spelling"]
        )
        .filter(
            (min_edits <= max_distance)
            & (F.col("candidate") < rank)
            & _is_within_edit_distance(candidate_spelling, max_distance)
        )
        .groupBy(*keys, "spelling", "sale_count")
        .agg(F.min("candidate")["spelling"].alias("preferred"))
    )


def _is_within_edit_distance(candidate: Column, max_distance: int) -> Column:
    return F.levenshtein(F.col("spelling"), candidate, max_distance) >= 0
