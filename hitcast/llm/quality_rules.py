"""Quality rules for text: one table of thresholds, compiled into Spark expressions.

Every measure is a column expression over the words and lines of a whole text,
and :data:`THRESHOLDS` says between which values a good text lies. All of it is
built-in Spark functions evaluated row by row where the text is read; nothing is
shuffled. Only the frequent words of languages that have no list here are first
counted, in all texts of such a language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hitcast.session import table_path

#: Frequent short words by language; running text is full of these. :func:`stop_words` adds those of other languages.
LISTED_WORDS = {
    "en": ("a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this",
           "to", "was", "with"),
    "fr": ("au", "ce", "dans", "des", "du", "elle", "est", "et", "il", "je", "la", "le", "les", "ne", "par", "pas", "pour",
           "que", "qui", "sur", "un", "une"),
    "de": ("auf", "das", "dem", "den", "der", "die", "ein", "eine", "er", "ich", "ist", "mit", "nicht", "sich", "sie", "und",
           "von", "zu"),
    "es": ("como", "con", "de", "del", "el", "en", "es", "lo", "los", "más", "no", "o", "para", "por", "se", "su", "y"),
}
STOP_WORDS = tuple(word for words in LISTED_WORDS.values() for word in words)
#: Words taken of a language without a list.
FREQUENT_WORDS = 30
SYMBOLS = "#*$%&|<>"
#: The white space that separates words.
SPACE = " \t\n\x0b\f\r"
#: Letters of scripts that put no space between words, and how many of them make a word, about.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
UNSPACED_WORD = 3
#: Words in a window whose repetition counts.
WINDOW = 8

#: measure, least and greatest value of a good text (None: no limit).
THRESHOLDS = (
    ("words", 20, None),
    ("repeated_share", None, 0.30),
    ("word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.30),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.50),
    ("shouted_share", None, 0.70),
)


def _repeated_words(grams: Column) -> Column:
    """Words covered by the windows whose hash occurs at least twice in ``grams``."""
    placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.array().cast("array<int>")).otherwise(
        F.sort_array(F.transform(
            F.filter(F.transform(F.arrays_zip(placed.alias("at"), F.slice(placed, 2, F.size(grams)).alias("next"),
                                              F.concat(F.array(F.lit(None)), placed).alias("last")), lambda x: x),
                     lambda x: F.coalesce(x["at"]["g"] == x["next"]["g"], F.lit(False))
                     | F.coalesce(x["at"]["g"] == x["last"]["g"], F.lit(False))),
            lambda x: x["at"]["i"])))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")


def stop_words(documents: DataFrame, text: str = "text", lang: str = "lang") -> tuple[str, ...]:
    """``STOP_WORDS`` and, of every other language that ``documents`` are labelled with, the words found in most different texts.

    If no document is labelled, all count as one language.
    """
    rows = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    if rows.where("lang is not null").isEmpty():
        rows = rows.withColumn("lang", F.lit(""))
    rows = rows.where(~F.col("lang").isin(*LISTED_WORDS))
    if rows.isEmpty():
        return STOP_WORDS
    counts = (rows.distinct().select("lang", F.explode(F.array_distinct(_words(F.lower("text")))).alias("word"))
              .groupBy("lang", "word").count())
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    found = counts.withColumn("order", order).where(F.col("order") <= FREQUENT_WORDS).select("word").distinct().collect()
    return (*STOP_WORDS, *sorted({row["word"] for row in found} - set(STOP_WORDS)))


def text_measures(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = (),
                  frequent: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Columns ``keep`` and one row of measures per document; a null text counts as empty, ``frequent`` are the stop words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(*keep, whole.alias("_text"), _words(whole).alias("_words"))
    rows = rows.select(
        *keep, "_text", F.size("_words").alias("_n"), F.array_join("_words", "").alias("_joined"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(*frequent))).alias("_stops"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        F.filter(F.split("_text", "\n"), lambda line: F.translate(line, SPACE, "") != "").alias("_lines"))
    rows = rows.withColumn("_grams", F.when(F.col("_n") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.col("_n") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW))))
        .otherwise(F.array().cast("array<bigint>")))
    rows = rows.withColumn("_starts", _repeated_words(F.col("_grams")))
    covered = F.zip_with("_starts", F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1))),
                         lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.select(
        *keep, F.col("_n").cast("long").alias("n_words"), F.length("_joined").cast("long").alias("word_chars"),
        (F.length("_joined") - F.length(F.translate("_joined", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda total, x: total + x).cast("long").alias("n_repeat_words"),
        F.col("_stops").cast("long").alias("n_stop_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.length("_joined") - F.length(F.regexp_replace("_joined", "[A-Z]", ""))).cast("long").alias("n_capitals"),
        # such letters take two bytes more than a, and matter only where there are about as many as words
        F.when(F.octet_length("_joined") - F.length("_joined") >= F.col("_n"), F.length("_joined") - F.length(
            F.regexp_replace("_joined", UNSPACED, ""))).otherwise(0).cast("long").alias("n_unspaced"))


def measure(name: str) -> Column:
    """The value that a row of the threshold table limits.

    Letters of scripts without spaces count as words of ``UNSPACED_WORD`` letters, and
    are left out of account where stop words are sought.
    """
    n_words = F.col("n_words") + F.col("n_unspaced") / UNSPACED_WORD
    words = F.greatest(n_words, F.lit(1))
    return {
        "words": n_words,
        "repeated_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": (F.col("n_stop_words") + 1) / F.greatest(F.col("n_words") - F.col("n_unspaced"), F.lit(1)),  # one more, so that short texts may have none
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "shouted_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    }[name]


def broken_rules(thresholds: tuple = THRESHOLDS) -> Column:
    """Names of the rules a measured row breaks, in the order of the table."""
    def breaks(name, least, most):
        value = measure(name)
        out = F.lit(False) if least is None else value < least
        return out if most is None else out | (value > most)

    return F.array_compact(F.array(*(F.when(breaks(*rule), F.lit(rule[0])) for rule in thresholds)))


def judge_documents(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                    thresholds: tuple = THRESHOLDS, frequent: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """``keep``, the measures, ``broken`` (rules broken) and ``kept`` (none broken) for every row.

    A null, empty or blank text has no words and breaks the rule on them. Columns
    outside ``keep`` are not read, so their names don't matter; ``keep`` must not
    name a measure. An empty table gives an empty result.
    """
    return (text_measures(documents, text, keep, frequent).withColumn("broken", broken_rules(thresholds))
            .withColumn("kept", F.size("broken") == 0))


def good_documents(documents: DataFrame, text: str = "text", thresholds: tuple = THRESHOLDS,
                   frequent: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """The rows of ``documents`` that break no rule, with all their columns whatever their names."""
    judged = judge_documents(documents.select(F.struct("*").alias("_row"), F.col(text).alias("text")), keep=("_row",),
                             thresholds=thresholds, frequent=frequent)
    # a numbered row can't be filtered before it is measured, which would spell out every measure again for the filter
    numbered = judged.withColumn("_number", F.monotonically_increasing_id())
    return numbered.where(F.col("kept") & (F.col("_number") >= 0)).select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for all documents; ``base_failed`` marks texts that are too short or repeat themselves."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    judged = judge_documents(documents, frequent=stop_words(documents))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "broken")
