"""Infer a country and confidence score for free-text locations by fuzzy matching.

Locations are split on commas into parts, then into phrases up to the length of the longest reference name.
Phrases are matched, ignoring case and accents, against country, region and city names, and against places
that appear alongside a country in other adverts. The first pass allows one typo and joins on
single-character deletion variants, which avoids a cross join with the reference names.
Unmatched locations go through a second join, on name segments, which allows two or three typos in long
names. Phrases are deduplicated across locations before both joins.
"""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilltide.board.place_names import COUNTRY_NAMES, REGION_NAMES
from skilltide.functions.evaluation import with_pushdown_barrier
from skilltide.functions.lookups import typed_literal
from skilltide.functions.text import UNKNOWN
from skilltide.operators.joins import LookupTable, broadcast_if_small
from skilltide.operators.ranking import top_n_per_group
from skilltide.session import checkpoint, get_shuffle_partitions
from skilltide.sources.rules import Rules

COUNTRY_RULE_SETS = ("board_country", "iso_country", "remote_country", "salary_country")
MATCH_KINDS = ["country", "region", "city", "place"]
# Minimum fraction of an inferred place's adverts that must agree on its country.
MIN_PLACE_AGREEMENT = 0.9

# Confidence starts at 1. Typo penalties are in characters, relative to name length, and higher for the first character.
TYPO_LETTERS, FIRST_LETTER_TYPO_LETTERS = 1.0, 1.5
# Confidence multipliers for leading words, trailing words, and a last part that may be an unrecognised country.
WORDS_BEFORE = 0.9
WORDS_AFTER = 0.8
UNMATCHED_LAST_PART = 0.5
MIN_CONFIDENCE = 0.7
# Minimum name lengths at which a second and a third typo are allowed.
EXTRA_TYPO_MIN_LENGTHS = (9, 12)
MAX_TYPOS = 1 + len(EXTRA_TYPO_MIN_LENGTHS)

# Stop words for work arrangements and broad areas, which appear next to or instead of a place name.
NON_PLACE_TERMS = (
    *(
        "remote",
        "hybrid",
        "onsite",
        "on site",
        "home office",
        "office",
        "anywhere",
        "worldwide",
        "flexible",
    ),
    *("greater", "area", "near", "in", "europe", "emea", "eu", UNKNOWN),
)

_NON_PLACE_PATTERN = f"^ *(?:(?:{'|'.join(NON_PLACE_TERMS)})(?: +|$))*+$"
_PHRASE_DELIMITER = r"[()/|;]|\s-+\s"
_DECOMPOSED = {
    char: unicodedata.normalize("NFD", char)[0] for char in map(chr, range(0xC0, 0x400))
}
ACCENT_FOLDING_MAP = {
    **{
        char: base_char
        for char, base_char in _DECOMPOSED.items()
        if char.islower() and char != base_char
    },
    **{"ø": "o", "ł": "l", "đ": "d", "ı": "i"},
}


def match_unknown_locations(
    adverts: DataFrame, rules: Rules, gazetteer: DataFrame | None = None
) -> DataFrame:
    """Return the best match and its details for each location with an unknown country.

    Among matches that meet ``MIN_CONFIDENCE``, later parts rank first because they name the wider area. Ties
    are broken by the number of parts supporting the country, then confidence, phrase length and match kind.
    The country stays ``unknown`` if nothing matches or the top matches conflict. ``gazetteer`` uses the
    ``place_names`` schema.
    """
    locations = checkpoint(
        adverts.groupBy("job_location", "country_code").agg(
            F.count("*").alias("job_count")
        )
    )
    unknown_locations = locations.filter(F.col("country_code") == UNKNOWN).drop(
        "country_code"
    )
    return _match_locations(
        unknown_locations, locations.drop("country_code"), rules, gazetteer
    )


def with_inferred_country(
    adverts: DataFrame, rules: Rules, gazetteer: DataFrame | None = None
) -> DataFrame:
    """Add the best country match to each advert, matching each distinct ``job_location`` once."""
    locations = checkpoint(
        adverts.groupBy("job_location").agg(F.count("*").alias("job_count"))
    )
    matches = checkpoint(
        _match_locations(locations, locations, rules, gazetteer).drop("job_count")
    )
    return LookupTable(matches).attach(adverts, "job_location")


def _match_locations(
    target_df: DataFrame,
    training_df: DataFrame,
    rules: Rules,
    gazetteer: DataFrame | None,
) -> DataFrame:
    repartitioned = target_df.repartition(
        get_shuffle_partitions(target_df), "job_location"
    )
    # Use a surrogate key to avoid copying the full location text into every phrase row.
    keyed = checkpoint(
        repartitioned.withColumn("location_key", F.monotonically_increasing_id())
    )
    reference_names = checkpoint(
        _build_reference_names(target_df.sparkSession, rules, gazetteer)
    )
    names = checkpoint(
        reference_names.unionByName(_infer_place_names(training_df, reference_names))
    )
    max_words = reference_names.agg(
        F.max(F.size(F.split("matched_name", " ")))
    ).first()[0]
    max_length = names.agg(F.max(F.length("matched_name"))).first()[0]
    # One typo adds at most one word or one character, so longer phrases cannot match.
    phrases = _extract_phrases(keyed, max_words + 1).filter(
        F.length("phrase") <= max_length + 1
    )
    columns = [
        "location_key",
        "country_code",
        "matched_name",
        "match_kind",
        "typos",
        "confidence",
    ]
    strict_candidates = checkpoint(_candidates(phrases, names, _match_within_one_typo))
    strict_matches = checkpoint(_select_best_match(strict_candidates).select(columns))
    unmatched_phrases = _extract_phrases(
        keyed.join(strict_matches, "location_key", "left_anti"), max_words + MAX_TYPOS
    )
    fallback_candidates = _candidates(
        unmatched_phrases.filter(F.length("phrase") <= max_length + MAX_TYPOS),
        names,
        _match_multiple_typos,
    )
    fallback_matches = _select_best_match(
        strict_candidates.join(strict_matches, "location_key", "left_anti").unionByName(
            fallback_candidates
        )
    ).select(columns)
    return keyed.join(
        strict_matches.union(fallback_matches), "location_key", "left"
    ).selectExpr(
        "job_location",
        "job_count",
        f"coalesce(country_code, '{UNKNOWN}') AS country_code",
        "matched_name",
        "match_kind",
        "typos",
        "confidence",
    )


def _normalize_text(text: Column | str) -> Column:
    """Normalise text to lowercase, unaccented words separated by single spaces."""
    unaccented = F.translate(
        F.lower(text), "".join(ACCENT_FOLDING_MAP), "".join(ACCENT_FOLDING_MAP.values())
    )
    return F.trim(
        F.regexp_replace(F.regexp_replace(unaccented, r"\p{M}", ""), r"\P{L}+", " ")
    )


def _build_reference_names(
    spark: SparkSession, rules: Rules, gazetteer: DataFrame | None
) -> DataFrame:
    """Build (``matched_name``, ``country_code``, ``match_kind``) rows from rules, built-in names and the gazetteer."""
    entries = [
        [name, code, "country"]
        for rule_set in COUNTRY_RULE_SETS
        for name, code in rules[rule_set].items()
    ]
    for kind, names_by_code in {
        "country": COUNTRY_NAMES,
        "region": REGION_NAMES,
    }.items():
        entries += [
            [name, code, kind]
            for code, names in names_by_code.items()
            for name in names
        ]
    reference_names = (
        spark.range(1, numPartitions=1)
        .select(
            F.explode(typed_literal(entries, "array<array<string>>")).alias("entry")
        )
        .selectExpr(
            "entry[0] AS name", "entry[1] AS country_code", "entry[2] AS match_kind"
        )
    )
    if gazetteer is not None:
        reference_names = reference_names.union(
            gazetteer.select("place_name", "country_code", "place_kind")
        )
    normalized = reference_names.select(
        _normalize_text("name").alias("matched_name"), "country_code", "match_kind"
    )
    return normalized.distinct().filter("matched_name <> ''")


def _infer_place_names(locations: DataFrame, reference_names: DataFrame) -> DataFrame:
    """The same columns for the first parts of locations such as "Ghent, Belgium" that end in a country."""
    countries = reference_names.filter("match_kind = 'country'").selectExpr(
        "matched_name AS last_part", "country_code"
    )
    mentions = (
        locations.filter(F.col("job_location").contains(","))
        .select(
            _normalize_text(F.substring_index("job_location", ",", 1)).alias(
                "matched_name"
            ),
            _normalize_text(F.substring_index("job_location", ",", -1)).alias(
                "last_part"
            ),
            "job_count",
        )
        .join(broadcast_if_small(countries), "last_part")
        .groupBy("matched_name", "country_code")
        .agg(F.sum("job_count").alias("jobs"))
    )
    agreement_ratio = F.col("jobs") / F.sum("jobs").over(
        Window.partitionBy("matched_name")
    )
    is_trusted = (agreement_ratio >= MIN_PLACE_AGREEMENT) & ~F.col(
        "matched_name"
    ).rlike(_NON_PLACE_PATTERN)
    return (
        mentions.withColumn("trusted", is_trusted)
        .filter("trusted")
        .selectExpr("matched_name", "country_code", "'place' AS match_kind")
    )


def _extract_phrases(locations: DataFrame, max_words: int) -> DataFrame:
    """Split locations on delimiters and emit each span and its n-grams of up to ``max_words`` words.

    ``context`` is a confidence multiplier based on the words surrounding the phrase.
    """

    def context_weight(words_expr: str, weight: float) -> Column:
        return F.when(
            F.array_join(F.expr(words_expr), " ").rlike(_NON_PLACE_PATTERN), 1.0
        ).otherwise(weight)

    parts = F.filter(
        F.split("job_location", ","),
        lambda part: ~_normalize_text(part).rlike(_NON_PLACE_PATTERN),
    )
    ngram_lengths = f"sequence(1, least({max_words}, size(words) - first + 1))"
    context = context_weight("slice(words, 1, first - 1)", WORDS_BEFORE)
    context *= context_weight("slice(words, first + count, size(words))", WORDS_AFTER)
    return (
        locations.select("location_key", parts.alias("parts"))
        .selectExpr(
            "location_key",
            "size(parts) - 1 AS last_part_no",
            "posexplode(parts) AS (part_no, part)",
        )
        .withColumn(
            "words",
            F.explode(
                F.transform(
                    F.split("part", _PHRASE_DELIMITER),
                    lambda s: F.split(_normalize_text(s), " "),
                )
            ),
        )
        .selectExpr("*", "explode(sequence(1, size(words))) AS first")
        .selectExpr(
            "*",
            f"explode(array_union({ngram_lengths}, array(if(first = 1, size(words), 1)))) AS count",
        )
        .withColumn("phrase", F.expr("array_join(slice(words, first, count), ' ')"))
        .filter(~F.col("phrase").rlike(_NON_PLACE_PATTERN))
        .select(
            "location_key",
            "part_no",
            "last_part_no",
            "phrase",
            context.alias("context"),
        )
    )


def _candidates(
    phrases: DataFrame,
    names: DataFrame,
    match_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Join each phrase to its best ``match_fn`` match per country, subject to ``MIN_CONFIDENCE``.

    A common name appears in many locations and has many inferred misspellings. Ranking the matches before
    joining back to the locations avoids a many-to-many join explosion.
    """
    phrases = checkpoint(phrases)
    join_keys = ["phrase", "context"]
    # Phrases are small but expensive to match, so repartition explicitly to prevent partition coalescing.
    texts = (
        phrases.select(join_keys)
        .distinct()
        .repartition(get_shuffle_partitions(phrases), "phrase")
    )
    confidence_order = [F.desc("confidence"), _match_kind_priority(), "matched_name"]
    best_matches = top_n_per_group(
        _filter_by_confidence(match_fn(texts, names)),
        [*join_keys, "country_code"],
        confidence_order,
    )
    return phrases.join(best_matches, join_keys)


def _match_within_one_typo(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Match phrases to names with at most one typo.

    A typo is a substitution, deletion, insertion or transposition of adjacent characters.
    """
    name_variants = broadcast_if_small(
        _explode_deletion_variants(names, "matched_name"), max_rows=300_000
    )
    allows_typo = _confidence(TYPO_LETTERS, F.length("phrase") + 1) >= MIN_CONFIDENCE
    phrase_variants = _explode_deletion_variants(
        texts.withColumn("affords_a_typo", allows_typo), "phrase"
    )
    pairs = phrase_variants.filter("phrase_gap = 0 OR affords_a_typo").join(
        name_variants, "spelling"
    )
    is_anagram = "array_sort(split(phrase, '')) = array_sort(split(matched_name, ''))"
    is_transposition = f"abs(phrase_gap - matched_name_gap) = 1 AND {is_anagram}"
    typos = f"CASE WHEN phrase = matched_name THEN 0 WHEN levenshtein(phrase, matched_name) = 1 OR {is_transposition} THEN 1 END"
    # An exact match joins on every deletion variant, so keep only one of those rows.
    return pairs.filter("phrase_gap = 0 OR phrase <> matched_name").withColumn(
        "typos", with_pushdown_barrier(F.expr(typos))
    )


def _match_multiple_typos(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Match phrases to names with two or more typos, up to the limit for the name's length.

    A phrase is compared with a name only if it contains one of the name's segments, shifted by no more than
    the edits on either side can account for (Li et al., "Pass-Join", VLDB 2011).
    """
    name_features = names.withColumns(
        {
            "letters": F.length("matched_name"),
            "name_set": _letter_bitmask("matched_name"),
        }
    )
    name_segments = _explode_segments(name_features).selectExpr(
        *names.columns,
        "name_set",
        "xxhash64(letters, piece_no, substr(matched_name, start + 1, width)) AS piece",
    )
    remaining_edits = "(allowed - piece_no)"
    length_diff = "(length(phrase) - letters)"
    shifts = f"sequence(greatest(-piece_no, {length_diff} - {remaining_edits}), least(piece_no, {length_diff} + {remaining_edits}))"
    lengths = f"sequence(length(phrase) - {MAX_TYPOS}, length(phrase) + {MAX_TYPOS})"
    phrase_features = texts.withColumn(
        "phrase_set", _letter_bitmask("phrase")
    ).selectExpr("*", f"explode({lengths}) AS letters")
    phrase_segments = (
        _explode_segments(
            phrase_features.filter(
                _confidence(2 * TYPO_LETTERS, F.col("letters")) >= MIN_CONFIDENCE
            )
        )
        .filter(f"abs{length_diff} <= allowed")
        .selectExpr("*", f"explode({shifts}) AS shift")
        .selectExpr(
            "*",
            "xxhash64(letters, piece_no, substr(phrase, start + shift + 1, width)) AS piece",
        )
    )
    # Each typo adds at most one character, removes at most one, and costs at most two Levenshtein edits.
    candidate_filter = (
        "greatest(bit_count(phrase_set & ~name_set), bit_count(name_set & ~phrase_set)) <= allowed"
        " AND levenshtein(phrase, matched_name) <= 2 * allowed - abs(length(phrase) - letters)"
    )
    return (
        phrase_segments.join(
            broadcast_if_small(name_segments, max_rows=300_000), "piece"
        )
        .filter(candidate_filter)
        .select(*texts.columns, "allowed", *names.columns)
        .distinct()
        .withColumn("typos", with_pushdown_barrier(_count_typos()))
        .filter("typos BETWEEN 2 AND allowed")
    )


def _explode_segments(df: DataFrame) -> DataFrame:
    """Emit ``allowed`` + 1 segment rows for a name of length ``letters``, so at least one segment has no typo.

    Segments are separated by one character so that a transposition cannot affect two of them.
    """
    allowed_typos = 1 + sum(
        (F.col("letters") >= length).cast("int") for length in EXTRA_TYPO_MIN_LENGTHS
    )
    return (
        df.withColumn("allowed", allowed_typos)
        .filter("allowed > 1")
        .selectExpr("*", "explode(sequence(0, allowed)) AS piece_no")
        .selectExpr("*", "int((letters + 1) * piece_no DIV (allowed + 1)) AS start")
        .selectExpr(
            "*",
            "int((letters + 1) * (piece_no + 1) DIV (allowed + 1)) - start - 1 AS width",
        )
    )


def _letter_bitmask(col_name: str) -> Column:
    """Encode a string's characters as a 64-bit mask. Different characters may map to the same bit."""
    return F.expr(
        f"aggregate(split({col_name}, ''), 0L, (bits, letter) -> bits | shiftleft(1L, ascii(letter) % 64))"
    )


def _count_typos() -> Column:
    """Return the minimum number of transpositions plus Levenshtein edits from ``phrase`` to ``matched_name``.

    A transposition is only tried if the reversed character pair appears nearby in the name.
    """
    nearby_chars = (
        f"substr(matched_name, greatest(place - {MAX_TYPOS - 1}, 1), {2 * MAX_TYPOS})"
    )
    swap_positions = f"filter(sequence(1, length(phrase) - 1), place -> contains({nearby_chars}, reverse(substr(phrase, place, 2))))"
    swap_expr = "struct(overlay(one.text, reverse(substr(one.text, place, 2)), place) AS text, one.swaps + 1 AS swaps)"
    swapped_variants = (
        f"transform(filter(tried, one -> one.swaps < allowed), one -> {swap_expr})"
    )
    variants = f"aggregate({swap_positions}, array(struct(phrase AS text, 0 AS swaps)), (tried, place) -> tried || {swapped_variants})"
    return F.expr(
        f"array_min(transform({variants}, one -> one.swaps + levenshtein(one.text, matched_name)))"
    )


def _filter_by_confidence(pairs: DataFrame) -> DataFrame:
    """Score phrase-name pairs from ``typos`` and ``context``, and keep those that meet ``MIN_CONFIDENCE``."""
    first_char_typo = F.expr("int(left(phrase, 1) <> left(matched_name, 1))")
    penalty = (
        F.col("typos") - first_char_typo
    ) * TYPO_LETTERS + first_char_typo * FIRST_LETTER_TYPO_LETTERS
    confidence = _confidence(penalty, F.length("matched_name")).alias("confidence")
    scored = pairs.select(
        "phrase",
        "context",
        "matched_name",
        "country_code",
        "match_kind",
        "typos",
        confidence,
    )
    return scored.filter(F.col("confidence") >= MIN_CONFIDENCE)


def _confidence(penalty: Column | float, name_length: Column) -> Column:
    """Compute match confidence from the typo penalty relative to name length, weighted by ``context``."""
    return F.round(
        F.col("context") * (1 - F.try_divide(F.lit(penalty), name_length)), 3
    )


def _match_kind_priority() -> Column:
    return F.array_position(F.lit(MATCH_KINDS), F.col("match_kind"))


def _select_best_match(candidates: DataFrame) -> DataFrame:
    """Select the top-ranked candidate per location, excluding ties between countries."""
    confidence_order = [
        F.desc("confidence"),
        F.length("phrase").desc(),
        _match_kind_priority(),
    ]
    group_keys = ["location_key", "country_code"]
    # Each location has few candidates, so all three rankings can share one shuffle.
    candidates = candidates.repartition("location_key")
    best_per_part = top_n_per_group(
        candidates, [*group_keys, "part_no"], [*confidence_order, "matched_name"]
    )
    with_support = best_per_part.withColumn(
        "support", F.count("*").over(Window.partitionBy(*group_keys))
    )
    best_per_country = top_n_per_group(with_support, group_keys, [F.desc("part_no")])
    # The default frame of an ordered window includes higher-ranked rows, the current row and its ties.
    rank_window = Window.partitionBy("location_key").orderBy(
        F.desc("part_no"), F.desc("support"), *confidence_order
    )
    penalty_factor = F.when(
        F.col("part_no") < F.col("last_part_no"),
        UNMATCHED_LAST_PART ** (1 / F.col("support")),
    )
    return (
        best_per_country.withColumn("contenders", F.count("*").over(rank_window))
        .withColumn(
            "confidence", F.round(F.col("confidence") * penalty_factor.otherwise(1), 3)
        )
        .filter((F.col("contenders") == 1) & (F.col("confidence") >= MIN_CONFIDENCE))
    )


def _explode_deletion_variants(df: DataFrame, col_name: str) -> DataFrame:
    """Emit a row with the hash of the original string (gap 0) and of each single-character deletion variant."""
    return df.selectExpr(
        "*", f"explode(sequence(0, length({col_name}))) AS {col_name}_gap"
    ).selectExpr(
        "*",
        f"xxhash64(concat(left({col_name}, {col_name}_gap - 1), substr({col_name}, {col_name}_gap + 1))) AS spelling",
    )
