"""Detect benchmark items in documents, even when their numbers, names or units have been substituted.

Both sides are normalised to templates: "Mia runs 5 km" and "Omar runs 12 miles" both become
``<name> runs <number> <unit>``. Sliding windows (n-grams) of the templates are joined on their hash. Windows that
align between a document and an item are then checked for consistent slot values. Uses only the DataFrame API.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    arrays_overlap,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from keepline.llm.frames import (
    SideTable,
    document_key,
    max_broadcast_bytes,
    exclude_documents,
)
from keepline.runtime import checkpoint

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and common units of length, mass, volume, time and money.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros percent degree degrees
""".split()

# A number with its separators, a word, or one Chinese or Japanese character. Symbols such as $ count as punctuation.
_TOKEN_PATTERN = (
    r"[0-9]+(?:[.,][0-9]+){0,6}|[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"
)
_NUMBER_TOKEN_PATTERN = rf"(?<!\S)(?:[0-9]\S*|{'|'.join(NUMBER_WORDS)})(?!\S)"
_MIN_ITEM_TOKENS = 5
_MIN_FIXED_TOKENS = 3
_BYTES_PER_TOKEN = 48
_BYTES_PER_FILTER_CELL = 32


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    min_tokens: int = 13,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (item_id, text).

    An item is leaked if consistent windows of ``window`` tokens cover at least the fraction ``min_coverage``
    of its tokens, or at least ``min_tokens`` of them. Punctuation and whitespace are ignored, and fully
    lowercased or uppercased copies also match. An item shorter than ``window`` is a single window. Null items
    are skipped, as are items under five tokens, which are too generic to match. A window made up almost entirely
    of slots counts only if it is an exact copy or is supported by the surrounding passage.

    The output columns are ``document`` (the document key), ``doc_id``, ``item_id``, ``matched_tokens``,
    ``coverage`` and ``substitutions`` (the slots whose values differ). Duplicate rows in either input count once.
    """
    matches = _match_windows(
        documents, checkpoint(_build_benchmark_windows(benchmark, window))
    )
    item_coverage = (
        _filter_consistent_matches(matches)
        .groupBy("document", "item")
        .agg(
            size(array_distinct(flatten(collect_set("places"))))
            .cast("long")
            .alias("matched_tokens"),
            F.max("n_tokens").alias("n_tokens"),
            array_sort(array_distinct(flatten(collect_set("substitutions")))).alias(
                "substitutions"
            ),
        )
        .withColumn("coverage", col("matched_tokens") / col("n_tokens"))
    )
    leaks = item_coverage.filter(
        (col("coverage") >= min_coverage) | (col("matched_tokens") >= min_tokens)
    )
    return leaks.select(
        "document",
        "document.doc_id",
        "item.item_id",
        "matched_tokens",
        "coverage",
        "substitutions",
    )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage leaked item for every input row.

    That item (ties go to the smallest id) is described by ``item_id``, ``coverage`` and ``n_substitutions``,
    which are null, 0 and 0 for a clean document. ``match_options`` are passed to ``find_leaks``.
    """
    sort_key = struct(
        -col("coverage"), "item_id", size("substitutions").alias("n_substitutions")
    )
    leak_summary = (
        find_leaks(documents, benchmark, **match_options)
        .groupBy("document")
        .agg(
            count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            F.min(sort_key).alias("best"),
        )
    )
    joined = SideTable(leak_summary, "document", row_bytes=128).attach_to(
        documents.select(document_key())
    )
    return joined.select(
        "document.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("coverage").alias("coverage"),
        zeroifnull("best.n_substitutions").alias("n_substitutions"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the rows of ``documents`` flagged by ``find_leaks``, preserving all columns."""
    return exclude_documents(
        documents, find_leaks(documents, benchmark, **match_options)
    )


def with_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` (lowercased tokens) and ``template`` (the same tokens with typed slots).

    Any mixed-case word is treated as a name. This includes the first word of a sentence, in both documents
    and benchmark items, so a token's type never depends on its context.
    """

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            when(
                F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(word.isin(UNITS), UNIT)
            .when((token != word) & (token != upper(token)), NAME)
            .otherwise(word)
        )

    return (
        df.withColumn(
            "text",
            regexp_extract_all(coalesce("text", lit("")), lit(_TOKEN_PATTERN), 0),
        )
        .withColumn("words", transform("text", lambda token: lower(token)))
        .withColumn("template", zip_with("text", "words", to_template_token))
        .drop("text")
    )


def _explode_windows(templates: DataFrame, max_width: int) -> DataFrame:
    """Explode into one row per sliding window of ``width`` tokens and join ``key``.

    Each row has the window's ``start`` and its slices of ``words`` and ``template``. A window is keyed by its
    template hash, unless the template is all slots and would match too many texts. A window with few fixed
    tokens is also keyed by a hash of its words, with numbers masked unless every token is a number.
    """
    start, width = col("start"), col("width")

    def get_tokens(column: str) -> list[Column]:
        return [
            when(width > offset, get(column, start + offset))
            for offset in range(max_width)
        ]

    n_fixed = reduce(
        operator.add,
        [
            when(~token.startswith("<"), 1).otherwise(0)
            for token in get_tokens("template")
        ],
    )
    last_start = size("words") - width
    windows = templates.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    windows = windows.withColumns(
        {"n_fixed": n_fixed, "key": xxhash64(*get_tokens("template"))}
    )

    slices = {name: F.slice(name, start + 1, width) for name in ("words", "template")}
    window_text = array_join(slices["words"], " ")
    is_numeric = size(array_remove(slices["template"], NUMBER)) == 0
    words_key = xxhash64(
        when(is_numeric, window_text).otherwise(
            regexp_replace(window_text, _NUMBER_TOKEN_PATTERN, "0")
        )
    )
    join_keys = when(col("n_fixed") >= _MIN_FIXED_TOKENS, array("key")).otherwise(
        F.slice(array(words_key, "key"), 1, col("n_fixed") + 1)
    )
    return (
        windows.withColumn("key", explode(join_keys))
        .withColumns(slices)
        .drop("n_fixed")
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build windows for each item as written, plus lowercase and uppercase variants where names can't be detected."""
    case_variants = benchmark.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
        explode(array("text", lower("text"), upper("text"))).alias("text"),
    )
    templates = (
        with_templates(case_variants)
        .withColumns(
            {"n_tokens": size("words"), "width": least(size("words"), lit(window))}
        )
        .filter(col("n_tokens") >= _MIN_ITEM_TOKENS)
    )
    return _explode_windows(templates, window).distinct()


def _match_windows(documents: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document and item windows on ``key``, returning each match's offset (``shift``) and ``slots`` values."""
    row_bytes = col("width") * _BYTES_PER_TOKEN + 2 * octet_length(
        concat_ws("", "words")
    )
    bytes_by_width = dict(
        item_windows.groupBy("width").agg(F.sum(row_bytes)).collect()
    ) or {_MIN_ITEM_TOKENS: 0}
    templates = with_templates(documents.select(document_key(), "text"))
    windows = _explode_windows(
        templates.withColumn("width", explode(lit(sorted(bytes_by_width)))),
        max(bytes_by_width),
    )
    doc_windows = windows.select(
        "key", "document", col("start").alias("found_at"), col("words").alias("found")
    )
    n_bytes = sum(bytes_by_width.values())
    max_bytes = max_broadcast_bytes(documents.sparkSession)
    if n_bytes <= max_bytes:
        item_windows = broadcast(item_windows)
    else:
        doc_windows = _apply_bloom_filter(
            doc_windows,
            item_windows,
            min(n_bytes, max_bytes) // _BYTES_PER_FILTER_CELL + 1,
        )

    aligned_tokens = arrays_zip(
        col("template").alias("kind"), col("words").alias("original"), "found"
    )
    positions = sequence("start", col("start") + col("width") - 1)

    def filter_positions(predicate: Callable[[Column], Column]) -> Column:
        return array_compact(
            zip_with(
                aligned_tokens,
                positions,
                lambda token, pos: when(predicate(token), pos),
            )
        )

    return doc_windows.join(item_windows, "key").select(
        "document",
        "item",
        "n_tokens",
        (col("found_at") - col("start")).alias("shift"),
        positions.alias("places"),
        filter_positions(
            lambda token: (token.kind != NUMBER) & ~_is_substituted(token)
        ).alias("shared"),
        filter_positions(
            lambda token: (token.kind == NAME) & _is_substituted(token)
        ).alias("renamed"),
        F.filter(
            aligned_tokens, lambda token: token.kind.isin(NUMBER, NAME, UNIT)
        ).alias("slots"),
    )


def _apply_bloom_filter(
    doc_windows: DataFrame, item_windows: DataFrame, n_cells: int
) -> DataFrame:
    """Prefilter ``doc_windows`` to the keys in ``item_windows``, allowing a few false positives.

    This avoids shuffling the whole corpus when the benchmark is too large to broadcast. The Bloom filter is
    a table of at most ``n_cells`` 64-bit cells, and each key sets four bits in one cell.
    """
    cell = pmod("key", lit(n_cells))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = item_windows.groupBy(cell.alias("cell")).agg(
        bit_or(bitmask).alias("set_bits")
    )
    return doc_windows.join(
        broadcast(bloom_filter),
        [cell == col("cell"), bitmask.bitwiseAND(col("set_bits")) == bitmask],
        "semi",
    )


def _is_substituted(token: Column) -> Column:
    return token.original != token.found


def _filter_consistent_matches(matches: DataFrame) -> DataFrame:
    """Drop matches whose substitutions conflict with another window in the same passage.

    A value that repeats in the item must always map to the same replacement, and two different names must not
    map to the same name. Windows with the same shift form a passage, which is never longer than its item.

    A window with substitutions and fewer than three fixed tokens is a weak ("loose") match. It may be
    coincidental, so it never invalidates a strong ("firm") match. It is kept if the passage shares at least three
    non-numeric words with the item, or shares at least one and covers the whole item without conflicts. In both
    cases, substituted names must make up less than half of the passage.
    """

    def is_conflict(slot: Column, other: Column) -> Column:
        one_to_many = (slot.original == other.original) & (slot.found != other.found)
        many_to_one = (
            (slot.kind == NAME)
            & (slot.original != other.original)
            & (slot.found == other.found)
        )
        return one_to_many | many_to_one

    def find_conflicts(slots_col: str) -> Column:
        return F.filter(
            slots_col,
            lambda slot: _is_substituted(slot)
            & exists(slots_col, lambda other: is_conflict(slot, other)),
        )

    def flatten_distinct(arrays: Column | str) -> Column:
        return array_distinct(flatten(arrays))

    is_strong = (size("places") - size("slots") >= _MIN_FIXED_TOKENS) | ~exists(
        "slots", _is_substituted
    )
    strong_slots = flatten_distinct(
        F.filter("windows", lambda window: window.is_firm)["slots"]
    )
    n_matched, n_shared, n_renamed = (
        size(flatten_distinct(f"windows.{name}"))
        for name in ("places", "shared", "renamed")
    )
    is_full_match = (n_matched == col("n_tokens")) & (size("against_loose") == 0)
    is_supported = (n_shared >= when(is_full_match, 1).otherwise(_MIN_FIXED_TOKENS)) & (
        2 * n_renamed < n_matched
    )
    conflicting_slots = when(col("is_firm"), col("against_firm")).otherwise(
        col("against_loose")
    )
    return (
        matches.groupBy("document", "item", "n_tokens", "shift")
        .agg(
            collect_set(
                struct(
                    "places", "slots", "shared", "renamed", is_strong.alias("is_firm")
                )
            ).alias("windows")
        )
        .withColumns(
            {"all_slots": flatten_distinct("windows.slots"), "firm_slots": strong_slots}
        )
        .withColumns(
            {
                "against_loose": find_conflicts("all_slots"),
                "against_firm": find_conflicts("firm_slots"),
            }
        )
        .withColumn("is_borne_out", is_supported)
        .select(
            "document",
            "item",
            "n_tokens",
            "against_loose",
            "against_firm",
            "is_borne_out",
            inline("windows"),
        )
        .filter(
            (col("is_firm") | col("is_borne_out"))
            & ~arrays_overlap("slots", conflicting_slots)
        )
        .withColumn("substitutions", F.filter("slots", _is_substituted))
    )
