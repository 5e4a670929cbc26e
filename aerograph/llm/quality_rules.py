"""Rule-based quality filter: one projection of text ratios and thresholds.

A rule names a ratio and the range it must lie in.  ``RULES`` is compiled into
ordinary columns, so the whole filter runs inside the scan's stage without a
shuffle or a user function.  A text of any length is handled in its own row.

Stop words are listed for English, German, French and Spanish.  Texts in other
languages are not judged by their share of stop words, only by the other rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.rows import where_computed

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Low bits that hold a window's position beside its hash; no array is longer than that.
POSITION_BITS = 31

# Frequent function words of these languages.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
_FUNCTION_WORDS = (
    "the of and to a in is that for it as was with be by on not he his but at are this have from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an "
    "le la les de et un une du en que est pour qui dans par pas sur au plus avec "
    "el los se las por con una su para lo como más pero sus del y"
).split()
STOP_WORDS = _FUNCTION_WORDS + [word.capitalize() for word in _FUNCTION_WORDS]


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``low <= numerator / denominator <= high``; with ``where``, judge only texts for which it holds."""

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None
    where: str | None = None

    def fails(self) -> Column:
        ratio = F.col(self.numerator) / F.greatest(F.col(self.denominator), F.lit(1))
        failed = F.lit(False)
        if self.low is not None:
            failed = failed | (ratio < self.low)
        if self.high is not None:
            failed = failed | (ratio > self.high)
        return failed if self.where is None else F.col(self.where) & failed


MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

RULES = (
    Rule("mean_word_length", "word_chars", "n_words", low=2.0, high=20.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.3),
    Rule("stop_word_share", "n_stop_words", "n_words", low=0.03, where="has_stop_words"),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", high=0.5),
)


def _with_equal_neighbour(array: str, key) -> Column:
    """The elements of a sorted array whose ``key`` equals that of the element before or after."""

    def shared(item: Column, i: Column) -> Column:
        return key(item).eqNullSafe(key(F.get(array, i - 1))) | key(item).eqNullSafe(key(F.get(array, i + 1)))

    return F.filter(array, shared)


def _covered(starts: Column, width: int) -> Column:
    """How many positions windows of ``width`` at ascending ``starts`` cover together."""
    zero = F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        starts,
        zero,
        lambda done, start: F.struct(
            start.alias("last"), (done["words"] + F.least(start - done["last"], F.lit(width))).alias("words")
        ),
        lambda done: done["words"],
    )


def _has_stop_words(docs: DataFrame, body: Column) -> Column:
    """Whether stop words are listed for the text's language.

    The column ``lang`` decides where it holds a two-letter code, with or without
    a region.  Other texts count as covered unless most letters are not Latin.
    """
    foreign = F.regexp_count(body, F.lit(r"[\p{L}&&[^\p{IsLatin}]]")) * 2 > F.regexp_count(body, F.lit(r"\p{L}"))
    if "lang" not in docs.columns:
        return ~foreign
    code = F.regexp_extract(F.lower(F.col("_row")["lang"].cast("string")), "^([a-z]{2})(?:[-_]|$)", 1)
    return F.when(code != "", code.isin(*STOP_WORD_LANGUAGES)).otherwise(~foreign)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The text's counts in a struct column ``quality``, beside the columns of ``docs``.

    Words are runs of characters other than ASCII white space.  ``word_chars``
    counts code points in words, ``n_dup_lines`` the lines with a word that
    equal an earlier line, ``n_repeat_words`` the words inside three-word
    windows that occur at least twice in the text.  A null text counts as
    empty, and every count of an empty text is 0.  Windows are compared by
    their 64-bit hash.
    """
    body = F.coalesce(F.col("_row")[text], F.lit(""))
    words = F.array_remove(F.split(body, SPACE), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def window(i: Column) -> Column:
        return F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))

    # A short hash above the position sorts as a plain long; the few windows that
    # share one are then compared by their full hash.
    packed = F.transform(
        "_words", lambda _, i: F.shiftleft(window(i), POSITION_BITS).bitwiseOR(i.cast("long"))
    )
    position = lambda item: item.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    suspects = _with_equal_neighbour("_packed", lambda item: F.shiftright(item, POSITION_BITS))
    hashed = F.transform(suspects, lambda item: F.struct(window(position(item)).alias("hash"), position(item).alias("start")))
    repeated = _with_equal_neighbour("_suspects", lambda item: item["hash"])
    counted = (
        docs.select(F.struct("*").alias("_row"))
        .withColumns({"_words": words, "_lines": lines, "_symbols": F.regexp_count(body, F.lit(SYMBOLS))})
        .withColumn("_packed", F.sort_array(packed))
        .withColumn("_suspects", F.sort_array(hashed))
        .withColumn("_starts", F.sort_array(F.transform(repeated, lambda item: item["start"])))
    )
    stops = F.filter("_words", lambda w: w.isin(STOP_WORDS))
    quality = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("_starts"), 3).alias("n_repeat_words"),
        F.size(stops).cast("long").alias("n_stop_words"),
        _has_stop_words(docs, body).alias("has_stop_words"),
    )
    return counted.select("_row", quality.alias("quality"))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Columns ``row`` (the input row as a struct) and ``quality`` (counts and verdict).

    ``base_failed`` holds for fewer than ``MIN_WORDS`` words or more than half
    of the words in repeated windows; ``failed_rules`` names the rules of the
    table that the text breaks; ``kept`` is true if neither objects.  The input
    row stays in a struct, so its column names can't clash with the counts.
    """
    measured = measure(docs, text).select("_row", "quality.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > F.lit(MAX_REPEATED_SHARE) * F.col("n_words")
    )
    names = F.array_compact(F.array(*[F.when(rule.fails(), F.lit(rule.name)) for rule in rules]))
    counts = [c for c in measured.columns if c != "_row"]
    judged = measured.withColumns({"base_failed": base_failed, "failed_rules": names})
    kept = (~F.col("base_failed")) & (F.size("failed_rules") == 0)
    return judged.select(
        F.col("_row").alias("row"), F.struct(*counts, "base_failed", "failed_rules", kept.alias("kept")).alias("quality")
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    return where_computed(judge(docs, text), "quality.kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, failed rules and verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs).select(
        "row.doc_id",
        "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines", "quality.n_repeat_words",
        "quality.base_failed", "quality.kept", "quality.failed_rules",
    )
