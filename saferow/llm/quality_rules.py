"""Rules that tell prose from junk, by how far a text strays from its language.

A text is compared with references measured on the corpus itself: for each
language, the average histogram of character classes and, where very common words
are listed for it, the average histogram of these. The Jensen-Shannon distance to them
decides; short texts are guarded, since a histogram of few characters or words
says little. A language has a reference only if enough texts support it, and characters are
compared with a text's own language alone, so junk can't vouch for junk. Everything is built-in column code.

Null or blank texts have no words and fail the base rule. Columns other than
the text and language are passed through; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saferow.llm.columns import BLANKS, let, saved, words

# Very common words by language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "with"],
    "fr": ["le", "la", "de", "et", "les", "des", "un", "une", "en", "du"],
    "de": ["der", "die", "und", "das", "von", "den", "nicht", "mit", "ein", "zu"],
    "es": ["el", "la", "de", "que", "y", "en", "los", "un", "se", "del"],
}
PUNCTUATION = ".,;:!?'\"()"  # not part of a common word
SYMBOLS = "#*$%&|<>"
# Characters outside every listed class count as letters in lower case.
CHARACTER_CLASSES = {
    "blank": " \\t\\n\\x0B\\f\\r",
    "upper": "A-Z",
    "digit": "0-9",
    "stop": ".,;:!?'\"()\\-",
    "symbol": "#*$%&|<>@^_=+~/\\\\{}\\[\\]`",
    "beyond_ascii": "\\x{80}-\\x{10FFFF}",
}


@dataclass(frozen=True)
class Limits:
    """When a text is rejected."""

    min_words: int = 10  # fewer words fail
    max_repeat_percent: int = 20  # a larger share of words in repeated five-word windows fails
    # Largest distances to a reference. A histogram of n items strays by chance, so 1/sqrt(n) is allowed on top.
    characters: float = 0.18
    common_words: float = 0.20
    min_characters: int = 80  # shorter texts are not compared by characters
    min_common_words: int = 60  # texts with fewer words are not compared by common words
    min_texts: int = 20  # languages with fewer texts to compare have no reference
    languages: dict[str, list[str]] = field(default_factory=lambda: COMMON_WORDS)


def _kept_length(text: Column, of: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{of}]+", ""))


def character_counts(text: Column) -> Column:
    """Characters of each class, with all others last."""
    text = F.coalesce(text, F.lit(""))
    counts = [_kept_length(text, of) for of in CHARACTER_CLASSES.values()]
    return let(
        F.array(F.length(text), *counts),
        lambda n: F.array(*[n[k + 1] for k in range(len(counts))], n[0] - sum(n[k + 1] for k in range(len(counts)))),
    )


def common_word_counts(of: Column, n_words: Column, vocabulary: list[str]) -> Column:
    """How often each word of the vocabulary occurs in an array of bare words, with the rest of `n_words` last."""
    return let(
        F.filter(of, lambda w: w.isin(vocabulary)),
        lambda hits: F.array(
            *[F.size(hits) - F.size(F.array_remove(hits, word)) for word in vocabulary], n_words - F.size(hits)
        ),
    )


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; null where the sum is 0."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return let(total, lambda t: F.when(t > 0, F.transform(counts, lambda x: x / t)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, so 0 to 1) of a histogram to a fixed one."""

    def part(x: Column, y: Column) -> Column:
        middle = (x + y) / 2
        gain = lambda v: F.when(v > 0, v * F.log2(v / middle)).otherwise(0.0)
        return gain(x) + gain(y)

    terms = F.zip_with(p, q, part)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def repeated_window_words(of: Column, width: int = 5) -> Column:
    """Words covered by windows of `width` words that occur at least twice in the array."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - p, F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    def twice(ordered: Column) -> Column:
        same = lambda x, k: x["h"] == F.get(ordered, k)["h"]
        hits = F.filter(ordered, lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False)))
        return F.sort_array(F.transform(hits, lambda x: x["p"]))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, p: F.struct(h.alias("h"), p.alias("p")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(F.sort_array(placed), twice), covered)
        )

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    return let(of, lambda w: F.when(F.size(w) <= width, F.lit(0)).otherwise(let(windows(w), count)))


def measures(text: Column) -> dict[str, Column]:
    """Plain counts of a text, by name."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return {
        "word_chars": (F.length(text) - _kept_length(text, CHARACTER_CLASSES["blank"])).cast("bigint"),
        "n_symbols": _kept_length(text, SYMBOLS).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
    }


def _nearest(p: Column, lang_means: list[list[float]]) -> Column:
    """Distance of a histogram of counts to the nearest reference; null without references or counts."""
    if not lang_means:
        return F.lit(None).cast("double")
    means = F.array(*[F.array(*map(F.lit, q)) for q in lang_means])
    return let(shares(p), lambda x: F.array_min(F.transform(means, lambda q: distance(x, q))))


def _own(p: Column, lang: Column, lang_means: dict[str, list[float]]) -> Column:
    """Distance of a histogram of counts to the reference of its language; null without one."""
    if not lang_means:
        return F.lit(None).cast("double")
    means = F.create_map(*[x for name, q in lang_means.items() for x in (F.lit(name), F.array(*map(F.lit, q)))])
    return let(F.try_element_at(means, lang), lambda q: F.when(q.isNotNull(), let(shares(p), lambda x: distance(x, q))))


def judge(
    docs: DataFrame, keep: Sequence[str], text: str = "text", lang: str = "lang", limits: Limits = Limits()
) -> DataFrame:
    """The columns of `keep` with n_words, the counts of `measures`, both distances, base_failed and kept.

    Texts are read once: what is measured on them is stored, gives the
    references (one row for each language reaches the driver) and is then
    compared with them. Each document counts once for its language, so a few
    very long texts can't bend a reference. Texts are compared by characters if
    their language has a reference, and by common words if it also has a word
    list; all others, and those of unknown language, are judged by the base rule.
    """
    vocabulary = sorted({w for ws in limits.languages.values() for w in ws})
    source = F.col(text)
    bare = words(F.regexp_replace(F.lower(source), f"[{PUNCTUATION}]+", ""))
    of_words = let(
        words(source),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            repeated_window_words(w).cast("bigint").alias("n_repeat_words"),
            common_word_counts(bare, F.size(w), vocabulary).alias("common"),
        ),
    )
    kept = [F.col(c) for c in keep]
    measured = saved(
        docs.select(
            *kept, F.col(lang).alias("_lang"), of_words.alias("_words"), character_counts(source).alias("_characters"),
            *[count.alias(name) for name, count in measures(source).items()],
        ).select("*", "_words.*").drop("_words")
    )
    total = F.aggregate("_characters", F.lit(0), lambda a, x: a + x)
    comparable = {"_characters": total >= limits.min_characters, "common": F.col("n_words") >= limits.min_common_words}
    size = {"_characters": len(CHARACTER_CLASSES) + 1, "common": len(vocabulary) + 1}
    listed = F.col("_lang").isin(list(limits.languages))
    fit = {"_characters": comparable["_characters"] & F.col("_lang").isNotNull(), "common": comparable["common"] & listed}
    histograms = measured.select("_lang", *[F.when(fit[c], shares(F.col(c))).alias(c) for c in size])
    means = [F.when(F.count(c) >= limits.min_texts, F.array(*[F.avg(F.col(c)[k]) for k in range(n)])).alias(c) for c, n in size.items()]
    references = histograms.where("_lang is not null").groupBy("_lang").agg(*means).orderBy("_lang").collect()

    away = {
        "_characters": _own(F.col("_characters"), F.col("_lang"), {r["_lang"]: r["_characters"] for r in references if r["_characters"]}),
        "common": _nearest(F.col("common"), [r["common"] for r in references if r["common"]]),
    }
    away = {c: F.when(fit[c], far) for c, far in away.items()}
    by_chance = lambda length: 1 / F.sqrt(F.greatest(length, F.lit(1)))
    compared = measured.withColumns({"character_distance": away["_characters"], "word_distance": away["common"]})
    strange = (
        F.coalesce("character_distance", F.lit(0.0)) > limits.characters + by_chance(total)
    ) | (F.coalesce("word_distance", F.lit(0.0)) > limits.common_words + by_chance(F.col("n_words")))
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    return compared.withColumns({"base_failed": failed, "kept": ~failed & ~strange}).drop("_lang", "_characters", "common")
