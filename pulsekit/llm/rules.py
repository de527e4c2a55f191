"""Quality rules by distribution: Jensen-Shannon distance of a text to running text."""

from __future__ import annotations

import math
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.native import let, words
from pulsekit.plans.outputs import stage
from pulsekit.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Words that any running text of a language is full of: the bins of the word histogram.
COMMON_WORDS = {
    "en": "the of and to in a is that it was for on are with as be this by from at or an not but",
    "fr": "le la de et les des un une du est que qui dans en par pour sur pas au ce avec il elle ne",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}
BINS = 24
#: Character classes of the other histogram.  Most text is lower case, the last class, which also has all that fits none.
LOWER = r"[\p{Ll}\x20\x09-\x0D]+"
CLASSES = {"upper": r"[^\p{Lu}]+", "digit": r"[^\p{Nd}]+", "stop": r"[^.,;:!?'\"()-]+", "symbol": r"[^#*$%&|<>@^~=+_/\\{}\[\]]+"}

#: Punctuation around a word, which doesn't belong to it.
MARKS = ".,;:!?\"'()[]«»„“”—–-"
#: How far a histogram of n words strays from its source by chance: the mean square distance is this over n.
SCATTER = BINS / (8 * math.log(2))


def _with_later(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places later."""
    both = lambda h: let(F.greatest(F.size(h) - step, F.lit(0)), lambda n: F.zip_with(F.slice(h, 1, n), F.slice(h, step + 1, n), lambda a, b: F.xxhash64(a, b)))
    return let(hashes, both)


def window_hashes(ws: Column) -> Column:
    """Hashes of all windows of 8 words: of pairs of words, then of pairs of pairs, then of pairs of fours."""
    return _with_later(_with_later(_with_later(F.transform(ws, lambda w: F.xxhash64(w)), 1), 2), 4)


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of 8 words found twice or more in the text."""
    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = let(pairs, lambda p: F.filter(p, lambda x, k: ((k > 0) & (F.get(p, k - 1)["h"] == x["h"])) | (F.get(p, k + 1)["h"] == x["h"])))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end"))
    covered = F.aggregate(F.array_sort(F.transform(again, lambda x: x["i"])), start, step, lambda a: a["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n", -1), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]"))),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def shares(counts: Column) -> Column:
    """A histogram as shares of its sum; all zero if it is empty."""
    return let(counts, lambda c: let(F.aggregate(c, F.lit(0.0), lambda a, x: a + x), lambda n: F.transform(c, lambda x: F.when(n > 0, x / n).otherwise(0.0))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def histograms(docs: DataFrame) -> DataFrame:
    """doc_id, lang, base counts, and the shares of character classes and common words of every text."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"))
    common = F.create_map(*[F.lit(x) for lang, ws in COMMON_WORDS.items() for x in (lang, ws.split())])[F.col("lang")]
    ws = F.col("words")
    rest = F.regexp_replace("text", LOWER, "")
    left = lambda rest, others: F.length(F.regexp_replace(rest, others, ""))
    counted_classes = let(rest, lambda r: F.array(*[left(r, p) for p in [*CLASSES.values(), f"[^{SYMBOLS}]+"]]))
    bins = let(common, lambda c: F.filter(F.transform(ws, lambda w: F.array_position(c, F.lower(F.btrim(w, F.lit(MARKS))))), lambda p: p > 0))
    counted = let(bins, lambda found: F.array(*[F.size(found) - F.size(F.array_remove(found, F.lit(k).cast("long"))) for k in range(1, BINS + 1)]))
    rows = rows.withColumn("words", words(F.col("text"))).withColumn("windows", window_hashes(ws)).withColumn("classes", counted_classes).select(
        "doc_id", "lang", F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"), F.col("classes")[len(CLASSES)].cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"), repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.slice("classes", 1, len(CLASSES)).alias("class_counts"), F.coalesce(counted, F.array()).alias("word_counts"))
    other = lambda counts, total: F.array_append(counts, F.greatest(F.lit(0), total - F.aggregate(counts, F.lit(0), lambda a, x: a + x)).cast("int"))
    rows = rows.withColumn("classes", shares(other(F.col("class_counts"), F.col("word_chars")).cast("array<double>")))
    rows = rows.withColumn("commons", shares(other(F.col("word_counts"), F.col("n_words")).cast("array<double>")))
    return rows.drop("class_counts", "word_counts")


def references(spark: SparkSession) -> dict[str, tuple[list[list[float]], list[float]]]:
    """By language, and for program code: class shares of each sample of running text, and word shares of all.

    The samples (news, a recipe, minutes, a dialogue; two programs) belong to the library, so
    no input moves them.
    """
    samples = [(lang, text) for lang in [*COMMON_WORDS, "code"] for text in
               (lambda whole: [*whole.split("\n\n\n\n"), whole])((files("pulsekit.llm") / "running_text" / f"{lang}.txt").read_text("utf-8"))]
    rows = F.array(*[F.struct(F.lit(k).alias("doc_id"), F.lit(lang).alias("lang"), F.lit(text).alias("text")) for k, (lang, text) in enumerate(samples)])
    found = histograms(spark.range(1).select(F.inline(rows))).orderBy("doc_id").collect()
    own = {lang: [row for row in found if row.lang == lang] for lang, _ in samples}
    return {lang: ([list(row.classes) for row in rows[:-1]], list(rows[-1].commons)) for lang, rows in own.items()}


def judge(spark: SparkSession, docs: DataFrame, max_class_distance: float = 0.2, max_code_distance: float = 0.15, max_word_distance: float = 0.3,
          min_words: int = 20, min_words_for_words: int = 100) -> DataFrame:
    """Judge every text: doc_id, base counts, distances, base_failed and kept.

    A text fails at once with fewer than ``min_words`` words or with over 30 % of its words in
    repeated windows.  Otherwise it is kept if its character classes lie near those of program
    code, or near those of some running text of its language and, from ``min_words_for_words``
    words on, its common words do so too; what a text of its length strays by chance is allowed
    on top.  Other languages, and null ones, are judged by the character classes of all
    samples alone.  Null texts have no words and fail; repeated rows are judged each.
    """
    known = references(spark)
    code = known.pop("code")[0]
    rows = stage(spark, histograms(docs), "quality_rules", "histograms")
    rows = rows.withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    nearest = lambda samples: F.array_min(F.array(*[js_distance(F.col("classes"), F.array(*map(F.lit, sample))) for sample in samples]))
    by_lang = lambda value, other: F.coalesce(*[F.when(F.col("lang") == lang, value(*found)) for lang, found in known.items()], other)
    rows = rows.withColumn("class_distance", by_lang(lambda samples, _: nearest(samples), nearest([x for samples, _ in known.values() for x in samples])))
    rows = rows.withColumn("code_distance", nearest(code))
    rows = rows.withColumn("word_distance", by_lang(lambda _, commons: js_distance(F.col("commons"), F.array(*map(F.lit, commons))), F.lit(0.0)))
    near_words = F.col("word_distance") * F.col("word_distance") <= max_word_distance**2 + SCATTER / F.col("n_words")
    near = (F.col("class_distance") <= max_class_distance) & ((F.col("n_words") < min_words_for_words) | near_words)
    return rows.withColumn("kept", ~F.col("base_failed") & (near | (F.col("code_distance") <= max_code_distance))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "code_distance", "word_distance")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    return judge(spark, read_table(spark, base_dir, "documents"))
