"""Detect benchmark questions in documents, even when numbers, names and units have been changed.

Questions and documents are both normalised to templates, so "Ada walks 3 km" and "Tom walks twelve
miles" both become ``<name> walks <number> <unit>``. Sliding windows over the templates are joined
by hash, and their slot values are then compared. Everything here runs in the JVM.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import let, materialize

BROADCAST_WINDOWS = 200_000
BLOOM_FILTER_WORDS = 1 << 21

# Maximum number of tokens in a name or number, as in "Mary Ann Lee" or "two hundred fifty".
MAX_SLOT_TOKENS = 3

# Templates store the hash of each literal word, and these placeholders for all other tokens.
NAME, NUMBER, UNIT = 1, 2, 3

# Matches a number with its separators, a word, or a unit symbol.
_TOKEN = r"[0-9]++(?:[.,:/][0-9]++)*+|[\p{L}\p{M}]++|[\p{Sc}%°]"

# Numbers that are commonly spelled out.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature, percentage and currency.
_UNITS = """
    mm cm m km metre metres meter meters centimetre centimetres centimeter centimeters kilometre
    kilometres kilometer kilometers inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml litre litres liter liters cup cups pint pints gallon gallons
    ms sec second seconds min minute minutes hr hrs hour hours day days week weeks month months
    year years mph kph ° degree degrees % percent
    $ € £ ¥ ₹ cent cents dollar dollars euro euros yen rupee rupees
""".split()

# Common sentence-initial words that are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a after all an and are as at be before but by calculate can compute determine did do does during
    each every explain find for from given he her his how i if in is it its let no not now of on or
    she since so some suppose that the their then there these they this those to was we were what
    when where which while who why will with you
""".split()


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_literals: int = 3,
) -> DataFrame:
    """Find the items of ``benchmark`` (item_id, text) that occur in ``docs`` (doc_id, text).

    Case, punctuation and whitespace are ignored. Matching template windows of ``window`` tokens at
    the same relative offset form an alignment. An alignment is consistent if names map one-to-one
    and each unit always maps to the same unit; numbers are unconstrained, since two quantities may
    be equal by chance. In an inconsistent alignment, only windows with unchanged values count. The
    same applies to windows with fewer than ``min_literals`` literal words, which would otherwise
    match any numeric table. Names and numbers may also be replaced by longer or shorter ones, up to
    ``MAX_SLOT_TOKENS`` tokens.

    Returns doc_id, item_id, matched_tokens, item_tokens and reparameterised for each pair whose
    windows cover at least ``min_tokens`` tokens of the item, or the entire item if it is shorter.

    Null texts, items shorter than a window and rows with a null doc_id never match; an item without
    an id is reported with a null item_id. Duplicate rows do not affect the result. Texts are never
    truncated, extra columns are ignored, and empty input produces an empty result.
    """
    item_windows = materialize(
        _question_windows(benchmark, window, min_literals), "benchmark-windows"
    )
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.col("text").cast("string")
    )
    doc_windows = _windows(_tokenise(texts), window, min_literals).select(
        "doc_id",
        "start",
        "key",
        F.slice("values", F.col("start") + 1, window).alias("found"),
    )
    if item_windows.count() <= BROADCAST_WINDOWS:
        item_windows = F.broadcast(item_windows)
    else:
        doc_windows = _apply_bloom_filter(doc_windows, item_windows)
        item_windows = item_windows.hint("merge")

    def bind_slot(slot: Column) -> Column:
        return F.struct(
            slot["kind"], slot["value"], F.col("found")[slot["at"]].alias("found")
        )

    matches = (
        doc_windows.join(item_windows, "key")
        .withColumn("bindings", F.transform("slots", bind_slot))
        .withColumn(
            "unchanged", F.expr("forall(bindings, slot -> slot.value = slot.found)")
        )
        .filter("unchanged OR NOT verbatim")
    )
    return _filter_by_coverage(_alignments(matches), min_tokens)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Return doc_id, contaminated and the sorted matching item_ids for each row of ``docs``.

    ``reparameterised`` is true if any matched item has changed slot values. See
    ``find_benchmark_matches`` for ``settings`` and edge-case handling.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, **settings)
        .groupBy("doc_id")
        .agg(
            F.collect_set("item_id").alias("items"),
            F.max("reparameterised").alias("changed"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "sort_array(coalesce(items, array())) AS item_ids",
            "coalesce(changed, false) AS reparameterised",
        )
    )


def template(tokens: Column, lowercased: Column) -> Column:
    """Hash the ``lowercased`` tokens, replacing each number, unit and name with a placeholder."""

    def encode_token(token: Column, word: Column) -> Column:
        is_capitalised = (token != word) & (token != F.upper(token))
        return (
            F.when(
                F.ascii(token).between(ord("0"), ord("9")) | word.isin(_NUMBER_WORDS),
                NUMBER,
            )
            .when(word.isin(_UNITS), UNIT)
            .when(is_capitalised & ~word.isin(_SENTENCE_STARTERS), NAME)
            .otherwise(F.xxhash64(word))
        )

    return F.zip_with(tokens, lowercased, encode_token)


def _tokenise(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``template`` and the hashed ``values`` of its tokens."""

    def build_struct(tokens: Column, lowercased: Column) -> Column:
        values = F.transform(lowercased, lambda word: F.xxhash64(word))
        return F.struct(
            template(tokens, lowercased).alias("template"), values.alias("values")
        )

    encoded = let(
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_TOKEN), 0),
        lambda tokens: let(
            F.transform(tokens, F.lower),
            lambda lowercased: build_struct(tokens, lowercased),
        ),
    )
    return texts.select("*", F.inline(F.array(encoded))).drop("text")


def _is_slot(entry: Column) -> Column:
    return entry.isin(NAME, NUMBER, UNIT)


def _windows(tokenised: DataFrame, window: int, min_literals: int) -> DataFrame:
    """Explode into one row per sliding window, with its ``start`` position and join ``key``.

    A window with too few literal words must match exactly, so it is keyed on its values. Keying it
    on the template would join every run of numbers in the corpus to every one in the benchmark.
    """
    last_start = F.size("template") - window
    starts = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    entries, values = (
        [F.col(name)[F.col("start") + idx] for idx in range(window)]
        for name in ("template", "values")
    )
    num_literals = window - sum(_is_slot(entry).cast("int") for entry in entries)
    join_key = F.when(num_literals >= min_literals, F.xxhash64(*entries)).otherwise(
        F.xxhash64(*values)
    )
    return tokenised.withColumn("start", starts).withColumn("key", join_key)


def _question_windows(
    benchmark: DataFrame, window: int, min_literals: int
) -> DataFrame:
    """Build a fixed-size row for each window of each benchmark item variant.

    ``covers`` holds the original token positions that a window spans; variants with the same
    ``layout`` share the same position mapping. For variants with resized slots, only windows that
    contain a resized slot and do not split one are kept, since the rest are redundant.
    """
    variants = _resize_slots(_tokenise(_item_variants(benchmark)))
    cells = F.slice("cells", F.col("start") + 1, window)
    slots_intact = cells[0]["opens"] & cells[window - 1]["closes"]
    is_new = ~F.array_max("cells.resized") | (
        F.array_max(cells["resized"]) & slots_intact
    )

    def build_slot(cell: Column, idx: Column) -> Column:
        return F.struct(
            idx.alias("at"), cell["kind"].alias("kind"), cell["value"].alias("value")
        )

    return (
        _windows(variants, window, min_literals)
        .filter(is_new)
        .select(
            "key",
            "item",
            "item_id",
            "item_tokens",
            "layout",
            "verbatim",
            F.col("start").alias("item_start"),
            cells["origin"].alias("covers"),
            F.filter(
                F.transform(cells, build_slot), lambda slot: _is_slot(slot["kind"])
            ).alias("slots"),
        )
        .distinct()
    )


def _item_variants(benchmark: DataFrame) -> DataFrame:
    """Expand each item into slot-length and letter-case variants; length 0 keeps the original.

    No names are detected in all-uppercase or all-lowercase text. In title case every word looks
    like a name, so that variant must match ``verbatim``.
    """

    def build_variant(
        text: Column,
        name_tokens: int = 0,
        number_tokens: int = 0,
        verbatim: bool = False,
    ) -> Column:
        settings = {
            "name_tokens": name_tokens,
            "number_tokens": number_tokens,
            "verbatim": verbatim,
        }
        return F.struct(
            text.alias("text"),
            *(F.lit(value).alias(name) for name, value in settings.items()),
        )

    text = F.col("text").cast("string")
    variants = [
        build_variant(text, *lengths)
        for lengths in product(range(MAX_SLOT_TOKENS + 1), repeat=2)
    ]
    variants += [
        build_variant(F.lower(text)),
        build_variant(F.upper(text)),
        build_variant(F.initcap(text), verbatim=True),
    ]
    return benchmark.select(
        "item_id",
        F.xxhash64("item_id", text).alias("item"),
        F.inline(F.array(*variants)),
    )


def _resize_slots(variants: DataFrame) -> DataFrame:
    """Resize each variant's name and number slots, storing per-token metadata in ``cells``."""
    kinds = F.col("template")
    values = F.col("values")
    num_tokens = F.size("template")

    def is_run_start(idx: Column) -> Column:
        return ~(
            kinds[idx].isin(NAME, NUMBER) & kinds[idx].eqNullSafe(F.get(kinds, idx - 1))
        )

    def build_run_cells(start: Column, length: Column) -> Column:
        target_width = F.when(kinds[start] == NAME, F.col("name_tokens"))
        target_width = target_width.when(kinds[start] == NUMBER, F.col("number_tokens"))
        width = F.when(
            (target_width > 0) & (length <= MAX_SLOT_TOKENS), target_width
        ).otherwise(length)

        def build_cell(offset: Column) -> Column:
            origin = start + F.least(offset, length - 1)
            run_values = F.slice(values, start + 1, length)
            fields = {
                "kind": kinds[start],
                "value": F.when(width == length, values[origin]).otherwise(
                    F.xxhash64(run_values, offset)
                ),
                "origin": origin,
                "resized": width != length,
                "opens": (width == length) | (offset == 0),
                "closes": (width == length) | (offset == width - 1),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform(F.sequence(F.lit(0), width - 1), build_cell)

    def build_cells(run_starts: Column) -> Column:
        def expand_run(start: Column, run_idx: Column) -> Column:
            return build_run_cells(
                start, F.coalesce(F.get(run_starts, run_idx + 1), num_tokens) - start
            )

        return F.flatten(F.transform(run_starts, expand_run))

    run_starts = F.filter(F.transform(kinds, lambda _, idx: idx), is_run_start)
    return variants.select(
        "*", F.explode(F.array(let(run_starts, build_cells))).alias("cells")
    ).withColumns(
        {
            "item_tokens": num_tokens,
            "layout": F.xxhash64("cells.origin"),
            "template": F.col("cells.kind"),
            "values": F.col("cells.value"),
        }
    )


def _apply_bloom_filter(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Drop nearly all non-matching document windows before the shuffle, with no false negatives.

    The Bloom filter uses at most ``BLOOM_FILTER_WORDS`` 64-bit words, regardless of benchmark size.
    """
    word_idx = F.pmod("key", F.lit(BLOOM_FILTER_WORDS)).alias("word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_filter = item_windows.groupBy(word_idx).agg(
        F.expr(f"bit_or({bitmask}) AS seen")
    )
    probed = doc_windows.select("*", word_idx).join(F.broadcast(bloom_filter), "word")
    return probed.filter(f"({bitmask}) & ~seen = 0").select(doc_windows.columns)


def _alignments(matches: DataFrame) -> DataFrame:
    """Collect the item tokens ``covered`` by valid matches for each document, item and offset."""
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    grouped = matches.groupBy(
        "doc_id", "item", "item_id", "item_tokens", "layout", shift
    ).agg(
        _array_union_agg("covers").alias("covered"),
        _array_union_agg(F.when(F.col("unchanged"), F.col("covers"))).alias(
            "unchanged"
        ),
        _array_union_agg("bindings").alias("bindings"),
    )

    def is_unique(kind: str, field: str) -> Column:
        bindings = F.filter("bindings", lambda slot: slot["kind"] == kind)
        return F.size(F.array_distinct(bindings[field])) == F.size(bindings)

    is_consistent = (
        is_unique(NAME, "value") & is_unique(NAME, "found") & is_unique(UNIT, "value")
    )
    return grouped.withColumn(
        "covered", F.when(is_consistent, F.col("covered")).otherwise(F.col("unchanged"))
    )


def _array_union_agg(arrays: Column | str) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _filter_by_coverage(alignments: DataFrame, min_tokens: int) -> DataFrame:
    return (
        alignments.groupBy("doc_id", "item", "item_id", "item_tokens")
        .agg(
            F.size(_array_union_agg("covered")).alias("matched_tokens"),
            F.size(_array_union_agg("unchanged")).alias("unchanged_tokens"),
        )
        .filter(F.col("matched_tokens") >= F.least("item_tokens", F.lit(min_tokens)))
        .selectExpr(
            "doc_id",
            "item_id",
            "matched_tokens",
            "item_tokens",
            "unchanged_tokens < matched_tokens AS reparameterised",
        )
    )
