"""Quality rules whose cutoffs keep the loss of good documents under control.

Each rule rejects a document when one of its measures exceeds a cutoff.  A
cutoff is allowed for a language only if labelled documents prove, by an exact
binomial test, that it rejects at most a set share of that language's good
documents.  The tests of all rules, cutoffs and languages together are wrong
with at most a set probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.llm.tables import SPACES, WORD

#: Shares of its words or characters that a document is judged by.
MEASURES = {
    "symbols": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "word_length": "word_chars / n_words / 100",
}
#: Cutoffs tried for every measure.
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
#: Largest share of a language's good documents that all rules together may reject, and the
#: probability that this fails for any language.
LOSS, ERROR = 0.05, 0.05
#: How many bad documents caught outweigh one good document lost, both as shares.
LOSS_WEIGHT = 20

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that rules use; counts of a null text are 0.

    ``n_repeat_words`` counts the words inside any three-word window that the
    text holds twice or more.  Windows are compared by 64-bit hashes within
    one text; only texts that repeat a window have theirs sorted.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    kept = docs.columns
    counted = docs.select(
        "*",
        words.alias("_texts"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        lines.alias("_lines"),
    )
    counted = counted.withColumns({
        "_words": F.transform("_texts", lambda w: F.xxhash64(w)),
        "word_chars": F.char_length(F.array_join("_texts", "")).cast("long"),
    })
    counted = counted.select(
        *kept, "_words", "word_chars", "n_symbols", "n_capitals",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") >= 3, F.slice(F.transform(
            "_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
            1, F.greatest(F.size("_words") - 2, F.lit(1)))).alias("_windows"),
    )
    return _count_repeats(counted).select(
        *kept, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def _count_repeats(counted: DataFrame) -> DataFrame:
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    at = F.transform("_windows", lambda w, i: F.struct(w.alias("window"), i.alias("at")))
    ordered = counted.withColumn("_sorted", F.when(repeats, F.sort_array(at)))

    def twice(entry: Column, i: Column) -> Column:
        same = [F.coalesce(F.get("_sorted", j)["window"] == entry["window"], F.lit(False)) for j in (i - 1, i + 1)]
        return same[0] | same[1]

    starts = ordered.withColumn("_starts", F.sort_array(
        F.transform(F.filter("_sorted", twice), lambda entry: entry["at"])))
    covered = F.transform("_starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - s, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _measures() -> dict[str, Column]:
    """Every measure as a share; 0 where there is nothing to divide by."""
    return {name: F.coalesce(F.try_divide(*map(F.col, sql.split(" / ")[:2])), F.lit(0.0))
            / (100 if sql.endswith("100") else 1) for name, sql in MEASURES.items()}


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most ``k`` of ``n`` draws hit) at probability ``p``, summed exactly
    term by term in logarithms; 1 where ``k`` is above the mean."""
    first = n * F.log(F.lit(1 - p))
    odds = F.log(F.lit(p / (1 - p)))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    tail = F.aggregate(terms, F.struct(first.alias("term"), F.exp(first).alias("sum")), add, lambda s: s["sum"])
    return F.when(k <= n * p, tail).otherwise(1.0)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, loss: float = LOSS, error: float = ERROR) -> DataFrame:
    """One row per language with a cutoff for every measure, null where none is proven safe.

    ``labels`` has ``doc_id, quality``; rows with a null quality and documents
    that fail the fixed rules say nothing about cutoffs.  Each of the rules
    gets an equal part of ``loss``, and each test an equal part of ``error``.
    Among safe cutoffs the one that best separates the labels is chosen, the
    larger one of equals.  The result has as many rows as there are languages.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    judged = (measured.where(~base_failed()).select("doc_id", "lang", F.explode(F.create_map(
        *[part for name, value in _measures().items() for part in (F.lit(name), value)])).alias("measure", "value"))
        .join(known, "doc_id"))
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    counts = judged.groupBy("lang", "measure").agg(
        F.count_if(good).alias("n_good"), F.count_if(bad).alias("n_bad"),
        F.array(*[F.struct(F.lit(c).alias("cutoff"), F.count_if(good & (F.col("value") > c)).alias("lost"),
                           F.count_if(bad & (F.col("value") > c)).alias("caught")) for c in CUTOFFS]).alias("tried"))
    tests = counts.select("lang", "measure", "n_good", "n_bad", F.inline("tried"))
    strata = F.greatest(F.lit(1), F.lit(judged.select("lang").distinct().count()))
    allowed = error / (len(MEASURES) * len(CUTOFFS) * strata)
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - LOSS_WEIGHT * F.col("lost") / F.greatest("n_good", F.lit(1))
    safe = tests.where((F.col("caught") > 0) & (gain > 0)
                       & (binomial_tail(F.col("lost"), F.col("n_good"), loss / len(MEASURES)) <= allowed))
    best = safe.groupBy("lang", "measure").agg(F.max(F.struct(gain.alias("gain"), "cutoff"))["cutoff"].alias("cutoff"))
    return best.groupBy("lang").pivot("measure", list(MEASURES)).agg(F.first("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.  Languages without labels have no cutoffs and lose
    documents by the fixed rules only; a null language is one of its own."""
    limits = cutoffs.select(F.col("lang").alias("_lang"), *[F.col(m).alias(f"_{m}") for m in MEASURES])
    exceeded = [F.coalesce(value > F.col(f"_{name}"), F.lit(False)) for name, value in _measures().items()]
    rejected = exceeded[0]
    for one in exceeded[1:]:
        rejected = rejected | one
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop(*limits.columns))
