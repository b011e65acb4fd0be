"""Quality rules for texts, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.storage import row_key, stored
from tickspark.sources.tables import table_path

#: The commonest words of each language; other languages are compared by characters alone.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
#: Character classes; each takes its characters out of the text before the next counts.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+",
    "space": r"[ \t-\r]+",
    "symbol": r"[#*$%&|<>]+",
    "upper": r"\p{Lu}+",
    "digit": r"\p{Nd}+",
    "point": r"[.,;:!?'\"()-]+",
}
WINDOW = 8
#: Least words for a verdict from the word histogram and from the character histogram.
LEAST_WORDS, LEAST_CHARACTER_WORDS = 60, 20
#: Largest distances from the language's reference. Shorter texts scatter more, so each limit grows by NOISE over the root of the number of words.
WORD_LIMIT, CHARACTER_LIMIT, NOISE = 0.18, 0.2, 1.0


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window whose words come twice or more, from the windows' hashes."""
    sorted_windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def neighbours(s: Column) -> Column:
        equal = F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull()))))

    def covered(p: Column) -> Column:
        steps = F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    # A one-element array gives an intermediate result a name, so that it is computed once.
    places = F.transform(F.array(sorted_windows), neighbours)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.transform(places, covered)[0])


def _joined(step: int):
    """Combine each hash with the one ``step`` places on."""
    return lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))


def _listed_words(names: list[str]) -> Column:
    return F.filter("words", lambda x: x.isin(*names))


def text_profile(docs: DataFrame) -> DataFrame:
    """Counts of each row's whole text: those of the base rules, character classes and common words."""
    words = F.filter(F.split(F.coalesce(F.col("text"), F.lit("")), r"[ \t-\r]+"), lambda x: x != "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    kept = docs.select("doc_id", "lang", row_key().alias("row_key"), F.xxhash64("text").alias("text_key"), F.col("text").alias("rest"), words.alias("words"), lines.alias("lines"))
    counts = []
    for name, pattern in CHARACTER_CLASSES.items():
        kept = kept.withColumn("less", F.regexp_replace("rest", pattern, ""))
        kept = kept.withColumn(f"n_{name}", F.coalesce(F.length("rest") - F.length("less"), F.lit(0)).cast("long"))
        kept = kept.drop("rest").withColumnRenamed("less", "rest")
        counts.append(f"n_{name}")
    kept = kept.withColumn("n_other", F.coalesce(F.length("rest"), F.lit(0)).cast("long")).drop("rest")
    hashes = F.transform("words", lambda x: F.xxhash64(x))
    for step in (1, 2, 4):
        hashes = F.transform(F.array(hashes), _joined(step))[0]
    windows = F.when(F.size("words") >= WINDOW, F.slice(hashes, 1, F.size("words") - (WINDOW - 1)))
    kept = kept.withColumn("windows", windows)
    common = F.lit(None).cast("array<string>")
    for lang, names in COMMON_WORDS.items():
        common = F.when(F.col("lang") == lang, _listed_words(names)).otherwise(common)
    return kept.select(
        "doc_id", "lang", "row_key", "text_key", F.size("words").cast("long").alias("n_words"), *counts, "n_other",
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).cast("long").alias("n_repeat_words"), common.alias("common"),
    )


def distance(p: list[Column], q: list[Column]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two distributions given part by part."""
    total = F.lit(0.0)
    for a, b in zip(p, q, strict=True):
        for x in (a, b):
            total += F.when(x > 0, x * F.log2(2 * x / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang).

    Base rules: a text fails with fewer than 20 words, or if over 30 % of its words lie in
    8-word windows that it has twice or more. Others are compared with their language: shares
    of character classes and of common words against the mean shares of all different texts of
    that language that pass the base rules, by Jensen-Shannon distance. A text too short for a
    histogram is not judged by it, nor is one without a language by the word histogram (its
    characters are compared with those of all texts without one). A null text has no words
    and fails. Returns doc_id, row_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, word_distance and character_distance; repeated rows
    stay.
    """
    docs = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    profile = stored(text_profile(docs), "quality")
    classes = [f"n_{x}" for x in [*CHARACTER_CLASSES, "other"]]
    characters = sum((F.col(x) for x in classes), F.lit(0))
    listed = F.create_map(*[x for lang, names in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, names)))])
    places = range(max(map(len, COMMON_WORDS.values())))
    hits = [F.coalesce(F.expr(f"size(filter(common, x -> x = get(names, {k})))"), F.lit(0)) for k in places]
    shares = profile.withColumns({"names": listed[F.coalesce("lang", F.lit(""))], "word_chars": characters - F.col("n_space")})
    shares = shares.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    shares = shares.withColumns({f"c{k}": F.col(x) / F.greatest(characters, F.lit(1)) for k, x in enumerate(classes)} | {f"w{k}": x / F.greatest("n_words", F.lit(1)) for k, x in enumerate(hits)})
    shares = shares.withColumn(f"w{len(places)}", 1 - sum((F.col(f"w{k}") for k in places), F.lit(0.0))).drop("names", "common")
    parts = [f"c{k}" for k in range(len(classes))] + [f"w{k}" for k in range(len(places) + 1)]
    different = shares.where("not base_failed").groupBy("lang", "text_key").agg(*[F.max(x).alias(x) for x in parts])
    reference = different.groupBy("lang").agg(*[F.avg(x).alias(f"{x}_") for x in parts]).withColumnRenamed("lang", "lang_")
    judged = shares.join(reference, F.col("lang").eqNullSafe(F.col("lang_")), "left")
    far = {
        name: distance([F.col(x) for x in parts if x[0] == name[0]], [F.col(f"{x}_") for x in parts if x[0] == name[0]]).alias(f"{name}_distance")
        for name in ("character", "word")
    }
    judged = judged.select("*", *far.values())
    room = NOISE / F.sqrt(F.greatest("n_words", F.lit(1)))
    odd = ((F.col("n_words") >= LEAST_CHARACTER_WORDS) & (F.col("character_distance") > CHARACTER_LIMIT + room)) | (
        (F.col("n_words") >= LEAST_WORDS) & F.col("lang").isin(*COMMON_WORDS) & (F.col("word_distance") > WORD_LIMIT + room)
    )
    return judged.select(
        "doc_id", "row_key", "n_words", "word_chars", F.col("n_symbol").alias("n_symbols"), "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"), "word_distance", "character_distance",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    bad = quality_verdicts(docs).where("not kept").select(F.col("row_key").alias("_row"))
    return docs.join(bad, row_key() == F.col("_row"), "left_anti")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on all ``documents``."""
    return quality_verdicts(spark.read.parquet(table_path(tables, "documents"))).drop("row_key")
