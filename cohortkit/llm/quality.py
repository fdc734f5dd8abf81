"""Quality rules: remove per-host boilerplate lines and flag documents with too little content left.

Uses only built-in Spark functions, so everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import (
    join_salted,
    let,
    unpack_row,
    add_salt,
    salt_bitmap_agg,
    materialize,
    pack_row,
)

_WORD = r"[^\x20\x09-\x0D]+"
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``apply_quality_rules``.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's
    distinct documents and in more than ``max_line_share`` of them. A document is ``depleted`` if
    removing those lines leaves fewer than ``min_words`` words or under ``min_percent_left`` percent
    of its words. It fails the base checks if the original text has fewer than ``min_words`` words,
    or if over ``max_repeat_percent`` percent are in repeated n-grams of ``repeat_window`` words.
    """

    max_line_documents: int = 4
    max_line_share: float = 0.002
    min_words: int = 20
    min_percent_left: int = 25
    repeat_window: int = 8
    max_repeat_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Remove boilerplate from ``docs`` (doc_id, text and ``host_col``) and add quality flags.

    Lines are compared after normalizing case, numbers and whitespace. Exact duplicates count as one
    document, so a mirrored article is not mistaken for boilerplate. All rows are returned, with
    ``text`` replaced by the remaining lines and these columns added:

    - n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words: signals of the original text;
    - n_boilerplate_lines, n_words_left: lines removed and words remaining;
    - base_failed, depleted, and kept, which is true if the other two are false.

    Null text is treated as empty and fails. Rows with a null host are grouped as one host. Each row
    is evaluated on its own text and host, even with a null or duplicate doc_id. A count equal to a
    threshold passes. Text is never truncated, input columns with the same name as an added column
    are overwritten, and empty input returns an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        "doc_id",
        F.xxhash64(docs[host_col]).alias("host"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
        pack_row(docs),
    )
    signals = F.inline(F.array(_compute_signals(F.col("text"), rules.repeat_window)))
    rows = _with_document_key(texts).select("holder", "version", "row", signals)
    lines = _with_document_key(materialize(_hashed_lines(texts), "host-lines"))
    rows = rows.join(_find_boilerplate(lines, rules), ["holder", "version"], "left")

    n_words = F.col("n_words")
    has_boilerplate = F.col("positions").isNotNull()
    words_left = F.greatest(n_words - F.coalesce("lost_words", F.lit(0)), F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    depleted = has_boilerplate & (
        (words_left < rules.min_words)
        | (100 * words_left < rules.min_percent_left * n_words)
    )
    raw_text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    return unpack_row(
        rows,
        {
            "text": F.when(
                has_boilerplate, _remove_lines(raw_text, F.col("positions"))
            ).otherwise(raw_text),
            **{name: F.col(name) for name in _SIGNALS},
            "n_boilerplate_lines": F.coalesce(F.array_size("positions"), F.lit(0)).cast(
                "bigint"
            ),
            "n_words_left": words_left,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~(base_failed | depleted),
        },
    )


def _compute_signals(text: Column, window_size: int) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_signals(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL)),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            let(
                _window_hashes(words, window_size),
                lambda hashes: _count_repeated_words(hashes, window_size),
            ),
        )
        named_values = zip(_SIGNALS, values, strict=True)
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in named_values)
        )

    return let(F.regexp_extract_all(text, F.lit(_WORD), 0), build_signals)


def _window_hashes(words: Column, window_size: int) -> Column:
    def hash_windows(hashes: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - window_size + 1, F.lit(0))
        )
        return F.transform(
            start_hashes,
            lambda _, i: F.xxhash64(*(hashes[i + k] for k in range(window_size))),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)


def _count_repeated_words(hashes: Column, window_size: int) -> Column:
    """Count the words covered by windows with a duplicate hash. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(window_size)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, n_words: acc + n_words)

    entries = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
    )


def _with_document_key(df: DataFrame) -> DataFrame:
    """Add the per-document join key ``holder``. Including doc_id avoids skew from duplicate texts."""
    return df.withColumn("holder", F.xxhash64("doc_id", "host", "version"))


def _hashed_lines(texts: DataFrame) -> DataFrame:
    """Return a narrow, hashed row per non-blank line. ``version`` identifies each distinct text."""

    def normalize_line(line: Column) -> Column:
        collapsed = F.trim(F.regexp_replace(F.lower(line), _IRREGULAR_SPACE, " "))
        return F.regexp_replace(collapsed, "[0-9]+", "0")

    lines = F.posexplode(F.transform(F.split("text", "\n"), normalize_line)).alias(
        "position", "line"
    )
    return (
        texts.select("doc_id", "host", "version", lines)
        .filter("line != ''")
        .selectExpr(
            "doc_id",
            "host",
            "version",
            "position",
            "xxhash64(line) AS line",
            "octet_length(line) - octet_length(replace(line, ' ')) + 1 AS words",
        )
    )


def _find_boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``positions`` and total word count of boilerplate lines per affected document."""
    lines = add_salt(lines, "holder")
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("version").alias("host_documents")
    )
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("version").alias("documents"), salt_bitmap_agg())
        .filter(F.col("documents") > rules.max_line_documents)
        .join(materialize(host_counts, "host-sizes"), "host")
        .filter(F.col("documents") > rules.max_line_share * F.col("host_documents"))
        .select("host", "line", "salts")
    )
    boilerplate = (
        join_salted(lines, frequent_lines, ["host", "line"])
        .groupBy("holder", "version")
        .agg(F.collect_set(F.struct("position", "words")).alias("lost"))
    )
    return boilerplate.selectExpr(
        "holder",
        "version",
        "lost.position AS positions",
        "aggregate(lost.words, 0L, (total, words) -> total + words) AS lost_words",
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(F.transform(remaining_positions, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
