"""Quality rules: plain counts per document, and how far its characters and common words stray from its language.

Every document becomes one row of counts in a single pass of built-in functions; no text is shuffled. The counts of each
language's documents, added up, are the reference distributions. A document passes if the Jensen-Shannon distance
between its distributions and those of the nearest language stays small. Common words are compared with each other, and
all together with the other words, so that a text without any is far from every language. Documents too short for a
distribution to mean anything are not judged by it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, store

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: A language is known from so many documents on. Its common words are those that stand twice or more in at least this share of them,
#: the most usual ones first, up to a number that keeps the counts of a document small.
MIN_DOCUMENTS = 20
COMMON_SHARE = 0.1
COMMON_WORDS = 12
#: Character classes besides lower-case letters, white space and the rest.
CLASSES = [r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\x22()-]"]
#: Largest distance, from 0 to 1, of a document that is kept.
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.75
#: The same for having fewer common words than usual, in a very long document. Chance moves short ones further: for n
#: words, ``SHARE_CHANCE`` over n is added to the square of the limit.
MAX_SHARE_DISTANCE = 0.12
SHARE_CHANCE = 1.5
#: Words from which a document is compared by character classes and its share of common words, and common words from
#: which these are compared with each other.
MIN_WORDS = 20
MIN_COMMON_WORDS = 30


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, size: int = 8) -> Column:
    """Number of words inside windows of ``size`` words (a power of two) that occur twice or more in ``words``."""

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(rows: Column) -> Column:
            alike = lambda row, k: row["h"] == F.get(rows, k)["h"]
            again = F.filter(rows, lambda row, k: F.coalesce(alike(row, k - 1), F.lit(False)) | F.coalesce(alike(row, k + 1), F.lit(False)))
            return F.array_sort(F.transform(again, lambda row: row["i"]))

        def cover(starts: Column) -> Column:
            steps = F.transform(starts, lambda at, k: F.coalesce(F.least(F.get(starts, k + 1) - at, F.lit(size)), F.lit(size)))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(placed, places), cover)
        )

    def doubled(codes: Column, reach: int) -> Column:
        """Hashes of twice as many words in a row: each made of two."""
        return let(codes, lambda c: F.zip_with(c, F.slice(c, reach + 1, F.size(c)), lambda a, b: F.xxhash64(a, b)))

    windows, reach = F.transform(words, lambda w: F.xxhash64(w)), 1
    while reach < size:
        windows, reach = doubled(windows, reach), 2 * reach
    windows = F.slice(windows, 1, F.size(words) - (size - 1))
    return F.when(F.size(words) < size, F.lit(0).cast("long")).otherwise(let(windows, count))


def text_words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, f"{SPACE}+")))


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The common words of each language of ``docs`` that has enough documents.

    Only words that a document repeats are counted, once for each document.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    again = lambda words: F.filter(words, lambda w, i: (w == F.get(words, i + 1)) & ~F.coalesce(w == F.get(words, i - 1), F.lit(False)))
    repeated = let(F.array_sort(text_words(F.col("text"))), again)
    # No word is empty, so the empty text counts documents.
    held = store(labelled.select("lang", F.explode(F.array_append(repeated, F.lit(""))).alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    languages = held.where((F.col("word") == "") & (F.col("n") >= MIN_DOCUMENTS)).select("lang", F.col("n").alias("documents"))
    usual = held.where(F.col("word") != "").join(languages, "lang").where(F.col("n") >= COMMON_SHARE * F.col("documents"))
    found: dict[str, list[str]] = {row["lang"]: [] for row in languages.collect()}
    for row in sorted(usual.collect(), key=lambda r: (-r["n"], r["word"])):
        if len(found[row["lang"]]) < COMMON_WORDS:
            found[row["lang"]].append(row["word"])
    return found


def counts(text: Column, common_to_any: list[str]) -> Column:
    """A struct of a text's counts, its words out of ``common_to_any`` and its character classes."""

    def of_rest(rest: Column, words: Column) -> Column:
        """``rest`` is the text without its lower-case letters, so most patterns have little to search."""
        of_class = lambda pattern: F.length(rest) - F.length(F.regexp_replace(rest, f"{pattern}+", ""))
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        chars = F.length(F.array_join(words, ""))
        common = F.filter(words, lambda w: w.isin(common_to_any))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            chars.cast("long").alias("word_chars"),
            of_class(f"[{SYMBOLS}]").cast("long").alias("n_symbols"),
            let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.array(F.length(text) - F.length(rest), *(of_class(c) for c in CLASSES), F.length(text) - chars).alias("classes"),
            let(common, lambda found: F.array(*(F.size(found) - F.size(F.array_remove(found, w)) for w in common_to_any))).alias("common"),
            F.length(text).alias("n_chars"),
        )

    return let(text_words(text), lambda w: let(F.regexp_replace(text, r"\p{Ll}+", ""), lambda rest: of_rest(rest, w)))


def shares(amounts: Column, total: Column) -> Column:
    """Amounts as shares of a total; all 0 if that is 0."""
    return F.transform(amounts, lambda n: F.coalesce(F.try_divide(n.cast("double"), total), F.lit(0.0)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two distributions."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))


def distributions(measured: DataFrame) -> DataFrame:
    """``measured`` with the shares of character classes (``class_shares``) and of common words (``word_shares``)."""
    rest = F.col("n_chars") - F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    return measured.select(
        "*",
        shares(F.concat("classes", F.array(rest)), F.col("n_chars")).alias("class_shares"),
        F.aggregate("common", F.lit(0), lambda a, b: a + b).alias("n_common"),
    ).withColumn("word_shares", shares(F.col("common"), F.col("n_common")))


def references(measured: DataFrame, languages: list[str], n_words: int) -> list[tuple[list[float], list[float], float]]:
    """Mean class shares and shares of the ``n_words`` common words of the documents of each language, and the share of common
    words among all; at most one row for each."""
    whole = measured.where(F.col("lang").isin(languages) & (F.col("n_words") >= MIN_WORDS))
    mean = lambda name, n: F.array(*(F.avg(F.col(name)[i]) for i in range(n)))
    found = whole.groupBy("lang").agg(
        mean("class_shares", len(CLASSES) + 3).alias("c"),
        F.array(*(F.sum(F.col("common")[i]) / F.greatest(F.lit(1), F.sum("n_common")) for i in range(n_words))).alias("w"),
        (F.sum("n_common") / F.sum("n_words")).alias("common"),
    )
    return [(row.c, row.w, row.common) for row in found.orderBy("lang").collect()]


def lack_distance(share: Column, usual: float) -> Column:
    """Distance of a text's split into common and other words from the usual one; 0 if it has no fewer common words."""
    split = lambda common: F.array(common, 1 - common)
    return distance(split(F.least(share, F.lit(usual))), split(F.lit(usual)))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts per row of ``docs`` and whether it passes the quality rules.

    Returns ``doc_id``; ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one, blank lines aside) and ``n_repeat_words`` (words in windows of 8 that occur twice or more);
    ``base_failed`` (fewer than 20 words, or more than 30 % of them repeated), ``class_distance``, ``word_distance``
    and ``share_distance`` (to the nearest language; null where the document is too short to judge) and ``kept``. A null
    text has no words. Characters and common words of a language are learned from its own documents. A language with too few of
    them isn't known, and its documents have no distances; those with a null ``lang`` are compared with all known languages.
    Repeated rows are judged alike.
    """
    learned = common_words(docs)
    words = sorted({w for own in learned.values() for w in own}) or [""]  # no word is empty
    measured = docs.select("doc_id", "lang", counts(F.coalesce("text", F.lit("")), words).alias("found")).select("doc_id", "lang", "found.*")
    measured = distributions(store(measured))
    known = references(measured, list(learned), len(words))
    array = lambda values: F.array(*(F.lit(float(v)) for v in values))
    nearest = lambda name, side: F.least(*(distance(F.col(name), array(r[side])) for r in known * 2)) if known else F.lit(None).cast("double")
    usual = min((common for *_, common in known), default=0.0)
    of_known = F.col("lang").isNull() | F.col("lang").isin(list(learned))
    comparable = (F.col("n_words") >= MIN_WORDS) & of_known
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.when(comparable, nearest("class_shares", 0)).alias("class_distance"),
        F.when(of_known & (F.col("n_common") >= MIN_COMMON_WORDS), nearest("word_shares", 1)).alias("word_distance"),
        F.when(comparable, lack_distance(F.col("n_common") / F.col("n_words"), usual)).alias("share_distance"),
    )
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    share_limit = F.sqrt(MAX_SHARE_DISTANCE**2 + SHARE_CHANCE / F.greatest("n_words", F.lit(1)))
    usual_share = F.coalesce("share_distance", F.lit(0.0)) <= share_limit
    return judged.withColumn("kept", ~F.col("base_failed") & near & usual_share)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document of ``folder``."""
    return judge_documents(read_documents(spark, folder))
