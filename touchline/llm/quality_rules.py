"""Rule-based text quality: repetition limits and divergence from language references.

Two histograms describe a document: the classes of its characters (lower-case
and upper-case letters, other letters, digits, sentence marks, symbols) and how
often the commonest words of its language occur. Each is compared with the median
histogram of all documents of the same language by the Jensen-Shannon distance
(0: equal, 1: nothing in common). A document that is far from its reference is
rejected. One whose language is unknown or rare is compared with the references
of all languages, and the nearest one counts. Everything is computed with
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents, stored

# The commonest function words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Word shares of texts with fewer words than this are too uneven to judge.
MIN_WORDS_FOR_SHARES = 100
MAX_CHAR_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.3
# The median of fewer documents says little about a language.
MIN_DOCUMENTS = 5
WINDOW = 3

_BLANKS = " \t\n\x0b\x0c\r"
_CHAR_CLASSES = ["\\p{Ll}", "\\p{Lu}", "\\p{Lo}\\p{M}", "\\p{N}", ".,;:!?'\"()\\-"]


def _removed(text: str, chars: str) -> Column:
    """How many characters of the column ``text`` are in the class ``chars``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{chars}]+", ""))


def _repeated_window_words(hashes: str) -> Column:
    """How many words lie in a window of three words that occurs at least twice.

    Windows are compared by 64-bit hashes. Sorted by hash, equal windows are
    neighbours; sorted by place, the windows found cover three words each, less
    where they overlap.
    """
    h = F.col(hashes)
    windows = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("w"), i.alias("i")))
    # Each step is bound to a variable, so that no lambda evaluates it again.
    places = _bind(F.array_sort(windows), lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, i: (F.get(s, i - 1)["w"] == x["w"]) | (F.get(s, i + 1)["w"] == x["w"])),
        lambda x: x["i"])))
    return _bind(places, lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b))


def _bind(value: Column, use) -> Column:
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each text: words, repetition, character classes and common words of ``lang``.

    Keeps doc_id and lang. A NULL text has no words. ``word_shares`` has one entry
    per language of ``COMMON_WORDS``: NULL for all but ``lang``, or none NULL if ``lang`` is.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    step = docs.select(
        "doc_id", "lang", F.split(text, "\n").alias("lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")).alias("words"))
    step = step.select(
        "doc_id", "lang", F.filter("lines", lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"), "words",
        F.array_join("words", "").alias("solid"), F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"))
    every = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    found = F.filter("words", lambda x: F.lower(x).isin(every))
    n_chars = F.length("solid")
    classes = [_removed("solid", c) for c in _CHAR_CLASSES]
    measured = step.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), n_chars.cast("long").alias("word_chars"),
        _removed("solid", "#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words("hashes").cast("long").alias("n_repeat_words"),
        F.array(*classes).alias("classes"), found.alias("found"))

    def common(lang: str) -> Column:
        counts = F.transform(F.array(*map(F.lit, COMMON_WORDS[lang])),
                             lambda w: F.size(F.filter("found", lambda x: F.lower(x) == w)))
        return F.when(F.col("lang").isNull() | (F.col("lang") == lang), _shares(counts, "n_words"))

    return measured.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _shares("classes", "word_chars").alias("char_shares"), F.array(*map(common, COMMON_WORDS)).alias("word_shares"))


def _shares(counts: str | Column, total: str) -> Column:
    """Counts as shares of ``total``, followed by the share of all the rest."""
    whole = F.greatest(F.col(total), F.lit(1)).cast("double")
    shares = F.transform(counts, lambda n: n / whole)
    return _bind(shares, lambda s: F.concat(s, F.array(F.greatest(
        F.lit(0.0), 1 - F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))))


def language_references(measures: DataFrame) -> DataFrame:
    """Median character-class and common-word shares over all documents of each language.

    Medians, unlike means, are not drawn towards junk as long as it is the smaller part.
    ``word_list`` is the place of the language in ``COMMON_WORDS``; languages without a
    list have neither that nor a ``word_reference``.
    """
    def median(col: Column, n: int) -> Column:
        return F.array(*[F.coalesce(F.percentile_approx(F.get(col, F.lit(i)), 0.5), F.lit(0.0)) for i in range(n)])

    place = F.array_position(F.array(*map(F.lit, COMMON_WORDS)), F.col("lang")).cast("int")
    word_list = F.when(place > 0, place - 1)
    known = measures.where((F.col("n_words") >= MIN_WORDS) & F.col("lang").isNotNull()).select(
        "lang", "char_shares", F.get("word_shares", word_list).alias("word_shares"))
    medians = known.groupBy("lang").agg(
        F.count("*").alias("n"), median(F.col("char_shares"), len(_CHAR_CLASSES) + 1).alias("char_reference"),
        median(F.col("word_shares"), max(map(len, COMMON_WORDS.values())) + 1).alias("word_reference"))
    return medians.where(F.col("n") >= MIN_DOCUMENTS).select(
        "lang", "char_reference", word_list.alias("word_list"),
        F.when(word_list.isNotNull(), F.col("word_reference")).alias("word_reference"))


def _without_case(reference: Column) -> Column:
    """The same mix of letters, digits and marks in a script that has no upper and lower case."""
    chars = reference["char_reference"]
    letters = F.get(chars, F.lit(0)) + F.get(chars, F.lit(1)) + F.get(chars, F.lit(2))
    none = F.lit(0.0)
    return F.struct(
        F.concat(F.array(none, none, letters), F.slice(chars, 4, len(_CHAR_CLASSES) - 2)).alias("char_reference"),
        F.lit(None).cast("int").alias("word_list"), F.lit(None).cast("array<double>").alias("word_reference"))


def jensen_shannon(p: str | Column, q: str | Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of shares; NULL if one is."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    distance = F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))
    return F.when(F.isnotnull(p) & F.isnotnull(q), distance)


def judge(measures: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``char_distance``, ``word_distance`` and ``kept``.

    A document whose language is NULL, or has fewer than ``MIN_DOCUMENTS``
    documents, is judged by the nearest of all references, also as they would be
    in a script without case. Common words count where the language has a list.
    """
    reference = F.struct("char_reference", "word_list", "word_reference")
    # One row with an entry per language, so this side is small at any scale.
    references = language_references(measures).agg(
        F.map_from_entries(F.collect_list(F.struct("lang", reference))).alias("by_lang"))
    references = references.select("by_lang", F.map_values("by_lang").alias("every")).select(
        "by_lang", F.concat("every", F.transform("every", _without_case)).alias("every"))

    def distances(r: Column) -> Column:
        chars = jensen_shannon("char_shares", r["char_reference"])
        words = jensen_shannon(F.get("word_shares", r["word_list"]), r["word_reference"])
        return _bind(F.struct(chars.alias("chars"), words.alias("words")), lambda d: F.struct(
            # Above 1, a limit is exceeded.
            F.greatest(d["chars"] / MAX_CHAR_DISTANCE, F.when(
                F.col("n_words") >= MIN_WORDS_FOR_SHARES, d["words"] / MAX_WORD_DISTANCE)).alias("excess"),
            d["chars"].alias("chars"), d["words"].alias("words")))

    own = F.try_element_at("by_lang", F.col("lang"))
    compared = F.when(own.isNotNull(), F.array(own)).otherwise(F.col("every"))
    rated = measures.crossJoin(F.broadcast(references)).withColumn(
        "nearest", F.array_min(F.transform(compared, distances))).withColumns({
            "char_distance": F.col("nearest.chars"), "word_distance": F.col("nearest.words"),
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))})
    far = F.coalesce(F.col("nearest.excess") > 1, F.lit(False))
    return rated.withColumn("kept", ~F.col("base_failed") & ~far).drop("by_lang", "every", "nearest")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict per row of ``docs`` (doc_id, text, lang; other columns are ignored)."""
    return judge(stored(text_measures(docs), "text-measures"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    # The hash tells apart rows that share an id or have none.
    tagged = docs.select(F.struct("doc_id", text_hash.alias("hash")).alias("doc_id"), "text", "lang")
    kept = apply_quality_rules(tagged).where("kept").select("doc_id.*").distinct()
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == kept["hash"])
    return docs.join(kept, same, "left_semi")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules applied to every stored document."""
    return apply_quality_rules(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")
