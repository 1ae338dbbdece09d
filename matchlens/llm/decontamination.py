"""Detect benchmark items in a corpus, including copies with changed numbers, names and units. Uses only Spark SQL.

Texts are normalised to templates: ``Tom ran 5 km`` becomes ``<name> RAN <number> <length>``. Token windows (n-grams)
of the document templates are hash-joined to those of the benchmark. Windows that match at the same offset form a
passage, which counts if its placeholder slots are filled consistently, meaning that item values map one-to-one to
document values. The passage must also retain some of the item's words; otherwise any two sequences of numbers would
match. Verbatim windows always count, regardless of the rest of their passage.

The corpus is scanned twice. The first pass carries only hashes, and the second checks only documents with a hit.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    initcap,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    startswith,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from matchlens.operators.joins import broadcast_if_small, union_by_name
from matchlens.sources.scratch import materialize

# Han and kana, including the kana length and voicing marks, are written without spaces between words.
UNSPACED_SCRIPT_CHARS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}ーｰﾞﾟ"
# Matches a word, one character of an unspaced script, a number, or a unit symbol next to a number. ASCII letters are
# listed first so that they skip the slow Unicode script lookup.
TOKEN_PATTERN = (
    rf"[a-zA-Z[[\p{{L}}\p{{M}}]&&[^{UNSPACED_SCRIPT_CHARS}]]]+|[{UNSPACED_SCRIPT_CHARS}]\p{{M}}*"
    r"|[0-9]++(?:[.,][0-9]++){0,8}|[%$€£¥](?![%$])(?:(?<![%$].)(?= ?[0-9])|(?<=[0-9] ?.))"
)
# Upper-case units by category. A unit can only be substituted with another from the same category.
UNIT_WORDS = {
    "length": "MM CM KM METER METERS METRE METRES KILOMETER KILOMETERS KILOMETRE KILOMETRES INCH INCHES FOOT FEET "
    "YARD YARDS MILE MILES",
    "mass": "MG KG GRAM GRAMS KILOGRAM KILOGRAMS TON TONS TONNE TONNES OZ OUNCE OUNCES LB LBS POUND POUNDS",
    "volume": "ML LITER LITERS LITRE LITRES CUP CUPS PINT PINTS GALLON GALLONS",
    "time": "SECOND SECONDS MINUTE MINUTES HOUR HOURS DAY DAYS WEEK WEEKS MONTH MONTHS YEAR YEARS",
    "speed": "MPH KPH KNOT KNOTS",
    "temperature": "CELSIUS FAHRENHEIT KELVIN",
    "money": "$ € £ ¥ CENT CENTS DOLLAR DOLLARS EURO EUROS RUPEE RUPEES YEN",
    "share": "% PERCENT",
}
# Templates encode placeholders as these small integers and every other token as its 64-bit hash.
PLACEHOLDER_CODES = {
    kind: code for code, kind in enumerate(["number", "name", *UNIT_WORDS])
}
ROW_KEY_COLUMNS = ["id_key", "text_key"]


@dataclass(frozen=True)
class LeakMatchSettings:
    """Thresholds for benchmark leak detection.

    Texts are compared in windows of ``window`` tokens. An item matches if verbatim windows and consistent passages
    cover ``min_tokens`` of its tokens, or all of them if it has fewer. Items under ``shortest_item`` tokens are too
    generic and are skipped. Windows with changed values count if at least the fraction ``min_consistency`` of their
    passage's slots fits a one-to-one substitution, and the passage retains at least ``min_words`` of the item's words,
    excluding numbers and units.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5
    min_consistency: float = 0.85
    min_words: int = 3


def _placeholder_or_hash(token: Column, folded: Column) -> Column:
    unit_codes = {
        unit: PLACEHOLDER_CODES[kind]
        for kind, units in UNIT_WORDS.items()
        for unit in units.split()
    }
    unit_code = map_from_arrays(lit(list(unit_codes)), lit(list(unit_codes.values())))[
        folded
    ]
    is_capitalised = startswith(folded, substring(token, 1, 1)) & (token != folded)
    return (
        when(folded.isin(*unit_codes), unit_code)
        .when(token < "A", PLACEHOLDER_CODES["number"])
        .when(is_capitalised, PLACEHOLDER_CODES["name"])
        .otherwise(xxhash64(folded))
    )


def _is_placeholder(code: Column) -> Column:
    return (code >= 0) & (code < len(PLACEHOLDER_CODES))


def _build_templates(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Tokenize each text and return the ``keys``, the upper-case tokens as ``values``, and the ``template``."""
    tokens_df = texts_df.select(
        *keys,
        regexp_extract_all(coalesce("text", lit("")), lit(TOKEN_PATTERN), 0).alias(
            "tokens"
        ),
    )
    normalised_df = tokens_df.withColumn(
        "values", transform("tokens", lambda token: upper(token))
    )
    return normalised_df.select(
        *keys,
        "values",
        zip_with("tokens", "values", _placeholder_or_hash).alias("template"),
    )


def _hash_windows(templates_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per ``start``, width and hash type, with the hash in ``window``.

    Every window is hashed by its values, which detects copies case-insensitively. Windows with both placeholders and
    literal words are also hashed by template. Placeholder-only windows are not, as they would match unrelated text.
    """

    def build_hashes(width: int) -> list[Column]:
        codes, values = [
            [get(name, col("start") + n) for n in range(width)]
            for name in ("template", "values")
        ]
        num_slots = reduce(add, [_is_placeholder(code).cast("int") for code in codes])
        return [xxhash64(*values), when(num_slots % width != 0, xxhash64(*codes))]

    last_start = size("template") - min(widths)
    starts_df = templates_df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    window_hashes = array(
        *(window_hash for width in widths for window_hash in build_hashes(width))
    )
    return starts_df.withColumn("window", explode(window_hashes)).filter(
        col("window").isNotNull()
    )


def _build_benchmark_index(
    benchmark_df: DataFrame, settings: LeakMatchSettings
) -> tuple[DataFrame, list[int]]:
    """Return all item windows and their distinct widths. Indexes three casings, as name detection depends on case."""
    case_variants = explode(array("text", upper("text"), initcap("text"))).alias("text")
    items_df = materialize(
        _build_templates(benchmark_df.select("item_id", case_variants), "item_id")
    )
    num_tokens = size("values")
    sized_df = items_df.withColumns(
        {"item_tokens": num_tokens, "width": least(num_tokens, lit(settings.window))}
    )
    eligible_df = sized_df.filter(col("item_tokens") >= settings.shortest_item)
    widths = sorted(eligible_df.agg(collect_set("width")).first()[0]) or [
        settings.window
    ]
    windows_df = union_by_name(
        _hash_windows(eligible_df.filter(col("width") == width), [width])
        for width in widths
    )
    item_values = F.slice("values", col("start") + 1, col("width")).alias("item_values")
    index_df = windows_df.select(
        "window",
        "item_id",
        "item_tokens",
        col("start").alias("item_start"),
        item_values,
    )
    return materialize(index_df.distinct()), widths


def _row_key() -> list[Column]:
    """Return a composite key of id and text hash that distinguishes documents with duplicate or null ids."""
    return [
        coalesce("doc_id", lit(-1)).alias("id_key"),
        xxhash64("text").alias("text_key"),
    ]


def _match_passages(
    candidates_df: DataFrame, index_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the item's matched ``positions`` and slot statistics for each document, item and alignment offset.

    ``verbatim_positions`` contains the positions covered by a window whose values are all unchanged.
    """
    hits_df = _hash_windows(
        _build_templates(candidates_df, "doc_id", *ROW_KEY_COLUMNS), widths
    )
    window_slices = [
        F.slice(name, col("start") + 1, max(widths)).alias(name)
        for name in ("template", "values")
    ]
    hits_df = hits_df.select(
        "doc_id", *ROW_KEY_COLUMNS, "window", "start", *window_slices
    ).join(broadcast_if_small(index_df), "window")
    is_verbatim = F.slice("values", 1, size("item_values")) == col("item_values")
    aligned_df = hits_df.withColumn("verbatim", is_verbatim).select(
        "*", posexplode("item_values").alias("step", "asked")
    )
    position = col("item_start") + col("step")
    code = get("template", "step")
    doc_value = get("values", "step")
    slot = when(
        _is_placeholder(code),
        struct(position.alias("position"), "asked", doc_value.alias("found")),
    )
    is_word = ~_is_placeholder(code) | (code == PLACEHOLDER_CODES["name"])
    unchanged_word_position = when(is_word & (col("asked") == doc_value), position)
    offset = (col("start") - col("item_start")).alias("shift")
    passages_df = aligned_df.groupBy(
        "doc_id", *ROW_KEY_COLUMNS, "item_id", "item_tokens", offset
    ).agg(
        collect_set(position).alias("positions"),
        collect_set(when(col("verbatim"), position)).alias("verbatim_positions"),
        collect_set(slot).alias("slots"),
        size(collect_set(unchanged_word_position)).alias("kept_words"),
    )

    def count_distinct_elements(values: Column | str) -> Column:
        return size(array_distinct(values))

    num_mappings = count_distinct_elements(arrays_zip("slots.asked", "slots.found"))
    num_conflicts = num_mappings - least(
        count_distinct_elements("slots.asked"), count_distinct_elements("slots.found")
    )
    consistency = 1 - num_conflicts / greatest(size("slots"), lit(1))
    num_changed = size(F.filter("slots", lambda x: x["asked"] != x["found"]))
    return passages_df.withColumns(
        {"consistency": consistency, "changed_slots": num_changed}
    ).drop("slots")


def _detect_leaks(
    docs: DataFrame, benchmark_df: DataFrame, settings: LeakMatchSettings
) -> DataFrame:
    index_df, widths = _build_benchmark_index(benchmark_df, settings)
    texts_df = docs.select("doc_id", "text", *_row_key())
    windows_df = _hash_windows(
        _build_templates(texts_df, *ROW_KEY_COLUMNS), widths
    ).select(*ROW_KEY_COLUMNS, "window")
    hits_df = windows_df.join(
        broadcast_if_small(materialize(index_df.select("window").distinct())), "window"
    )
    candidates_df = texts_df.join(
        broadcast_if_small(materialize(hits_df.select(*ROW_KEY_COLUMNS).distinct())),
        ROW_KEY_COLUMNS,
        "left_semi",
    )
    is_template_match = (col("consistency") >= settings.min_consistency) & (
        col("kept_words") >= settings.min_words
    )
    matched_positions = when(is_template_match, col("positions")).otherwise(
        col("verbatim_positions")
    )
    matched_df = _match_passages(candidates_df, index_df, widths).withColumn(
        "position", explode(matched_positions)
    )
    doc_position = (col("position") + col("shift")).cast("bigint")
    leaks_df = matched_df.groupBy(
        "doc_id", *ROW_KEY_COLUMNS, "item_id", "item_tokens"
    ).agg(
        size(collect_set("position")).alias("matched_tokens"),
        F.min(doc_position).alias("first_token"),
        F.max(doc_position).alias("last_token"),
        F.max(when(is_template_match, col("changed_slots")).otherwise(0)).alias(
            "changed_slots"
        ),
    )
    return leaks_df.filter(
        col("matched_tokens") >= least("item_tokens", lit(settings.min_tokens))
    )


def find_leaks(
    docs: DataFrame,
    benchmark_df: DataFrame,
    settings: LeakMatchSettings = LeakMatchSettings(),
) -> DataFrame:
    """Return one row for each document and each item of ``benchmark_df`` (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``item_id``, ``item_tokens`` (item length), ``matched_tokens`` (item tokens matched),
    ``first_token`` and ``last_token`` (the matched span in the document), and ``changed_slots`` (the maximum in any
    passage; 0 for a verbatim copy). Matching ignores punctuation, whitespace and the overall case of a text.

    Texts are searched in full regardless of length; null and empty texts never match. Duplicate rows in either table
    count once, and a null id is reported as null.
    """
    return _detect_leaks(docs, benchmark_df, settings).drop(*ROW_KEY_COLUMNS)


def drop_leaks(
    docs: DataFrame,
    benchmark_df: DataFrame,
    settings: LeakMatchSettings = LeakMatchSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, unchanged. Each row is checked on its own text."""
    leaked_keys_df = broadcast_if_small(
        materialize(
            _detect_leaks(docs, benchmark_df, settings).select(*ROW_KEY_COLUMNS)
        )
    )
    return (
        docs.select(*_row_key(), struct("*").alias("row"))
        .join(leaked_keys_df, ROW_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
