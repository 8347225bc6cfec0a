"""Quality rules: does a text look like its language?

Two histograms of each text are compared with those of its whole language: classes of
characters, and common words.  The Jensen-Shannon distance between them is small for
prose and large for shouting, symbol noise, word lists and menus.  Short texts have
noisy histograms, so a minimum length guards each comparison.  Base rules on
length and repetition come first.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from txnscope.llm.stored import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# The most frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "a",
    "der", "die", "und", "den", "von", "zu",
    "de", "la", "le", "les", "des", "et",
    "que", "el", "en", "y", "los", "un",
)
MIN_WORDS = 50
MAX_REPEATED = 50
MAX_DISTANCE = 0.4
MIN_LANGUAGE_SHARE = 0.001
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_classes", "common_words")


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _count(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, f"{pattern}+", ""))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in a text.

    Windows are hashed and sorted with their positions, so equal ones are neighbours.
    """
    def windows(keys: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(keys) - 2), lambda i: F.xxhash64(F.element_at(keys, i), F.element_at(keys, i + 1), F.element_at(keys, i + 2)))

    def positions(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        return _let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, i: (F.get(p, i - 1)["key"] == x["key"]) | (F.get(p, i + 1)["key"] == x["key"])), lambda x: x["at"])))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b)

    def when_any_repeats(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), _let(positions(keys), covered)).otherwise(0)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > 3, _let(_let(hashed, windows), when_any_repeats)).otherwise(0).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of each text; columns of the same names are replaced.

    Null texts count as empty.  ``character_classes`` counts lower- and upper-case
    letters of ASCII, digits, symbols, other ASCII marks, white space and the rest;
    ``common_words`` counts each of the common words, and the rest.
    """
    docs = docs.drop(*(c for c in docs.columns if c in MEASURES))
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))

    def common(found: Column) -> Column:
        counts = F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda word: F.size(F.filter(found, lambda x: x == word)))
        return F.concat(counts, F.array(F.lit(0)))

    lower, upper, digits, symbols, marks = (_count(whole, p) for p in ("[a-z]", "[A-Z]", "[0-9]", SYMBOLS, r"[!-/:-@\[-`{-~&&[^#*$%&|<>]]"))
    measured = docs.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
            _let(F.filter(F.transform(w, F.lower), lambda x: x.isin(*COMMON_WORDS)), common).alias("common"),
        )).alias("_words"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array(lower, upper, digits, symbols, marks, _count(whole, r"[\x20\x09-\x0D]"), F.char_length(whole)).alias("_classes"),
    )
    classes, common_ = F.col("_classes"), F.col("_words.common")
    sum_of = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    return measured.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.col("_words.n_words").alias("n_words"),
        (classes[6] - classes[5]).cast("long").alias("word_chars"),
        classes[3].cast("long").alias("n_symbols"),
        "n_dup_lines", F.col("_words.n_repeat_words").alias("n_repeat_words"),
        F.concat(F.slice(classes, 1, 6), F.array(classes[6] - sum_of(F.slice(classes, 1, 6)))).alias("character_classes"),
        F.concat(F.slice(common_, 1, len(COMMON_WORDS)), F.array(F.col("_words.n_words").cast("int") - sum_of(common_))).alias("common_words"),
    )


def _shares(counts: Column) -> Column:
    return _let(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0))))


def divergence(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms of counts."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(_shares(left), _shares(right), lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def references(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """Histograms of each language over all its texts, and of all languages together (``everything``).

    A language with less than a thousandth of all words has no row: its texts are
    compared with all languages together.  So there are at most 1,001 rows.
    """
    bins = {"character_classes": 7, "common_words": len(COMMON_WORDS) + 1}
    sums = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name, n in bins.items() for i in range(n)]
    rows = checkpoint(measured.groupBy(F.col(lang).alias("lang")).agg(F.sum("n_words").alias("words"), *sums))
    histogram = lambda name: F.array(*(F.col(f"{name}{i}").cast("double") for i in range(bins[name])))
    whole = rows.agg(*(F.sum(c).alias(c) for c in rows.columns if c != "lang"))
    columns = [histogram("character_classes").alias("usual_characters"), histogram("common_words").alias("usual_words")]
    total = F.sum("words").over(Window.partitionBy())
    own = rows.withColumn("total", total).where(F.col("words") >= F.col("total") * MIN_LANGUAGE_SHARE)
    return own.select("lang", F.lit(False).alias("everything"), *columns).union(whole.select(F.lit(None).cast("string"), F.lit(True), *columns))


def judge(measured: DataFrame, usual: DataFrame, lang: str = "lang") -> DataFrame:
    """``measured`` with base_failed, distance and kept.

    The distance adds those of both histograms.  A text is compared with its own
    language and with all languages together, and the nearer one counts, so texts in several
    languages or with a wrong label pass.  It is kept if it passes the base rules (at least
    50 words, at most half of them repeated) and its distance is at most 0.4.
    Texts that are too short to compare have a null distance.
    """
    pooled = usual.where("everything").first()
    own = usual.where("not everything").select(F.col("lang").alias("_lang"), "usual_characters", "usual_words")
    found = measured.join(F.broadcast(own), F.col(lang).eqNullSafe(F.col("_lang")), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))

    def distance(characters: Column, words: Column) -> Column:
        return divergence(F.col("character_classes"), characters) + divergence(F.col("common_words"), words)

    to_all = distance(*(F.array(*map(F.lit, pooled[c] or [0.0])).cast("array<double>") for c in ("usual_characters", "usual_words")))
    nearest = F.least(distance(F.col("usual_characters"), F.col("usual_words")), to_all)
    return found.select(
        *(F.col(f"`{c}`") for c in measured.columns), failed.alias("base_failed"),
        F.when(F.col("n_words") >= MIN_WORDS, nearest).alias("distance"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))


def keep_good_texts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the texts that the quality rules reject; columns stay as they are.

    The measures are stored once.  A verdict depends on text and language alone, so
    rejected rows are found again by two hashes of these.
    """
    names = [F.xxhash64(text, lang).alias("name_a"), F.hash(text, lang).alias("name_b")]
    measured = measure(docs.select(*names, F.col(text).alias("text"), F.col(lang).alias("lang")))
    measured = checkpoint(measured.select("name_a", "name_b", "lang", *MEASURES))
    rejected = judge(measured, references(measured)).where(~F.coalesce("kept", F.lit(False))).select("name_a", "name_b").distinct()
    named = docs.select(F.struct("*").alias("row"), *names)
    return named.join(rejected, ["name_a", "name_b"], "left_anti").select("row.*")
