"""Finding licence notices in documents, however their lines are wrapped.

A logistic regression over word n-grams tells which licence families the
paragraphs of a document may name.  It is trained on known notices, by
themselves and set into ordinary text, and on every different paragraph of the
documents without a licence.  It is trusted from the probability that one in a
thousand of these reaches.  Known notices of these families are
then laid along the words, across line breaks and comment marks: most of one
must fit, and the words that tell its family from similar ones must be there.
A paragraph that states a licence of no known family is reported as ``unknown``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardlens.llm.licence_texts import NOTICES, TELLING
from boardlens.llm.tables import stored

#: Share of a notice's word pairs that a passage must hold.
CONFIRMED = 0.75
#: Shorter stretches, as a share of a notice's word pairs, are taken for chance.
STRETCH = 0.1
#: Share of passages without a notice that may pass as one before the comparison.
FALSE_ALARMS = 0.001
#: The threshold is a multiple of one in so many.
STEPS = 10_000
#: Words after a passage in which the licence's version may follow.
AFTER = 2
#: No notice has more words.
LONGEST = max(len(re.findall("[A-Za-z0-9]+", n)) for own in NOTICES.values() for n in own)

UNKNOWN = "unknown"
#: Labels of the classifier; ordinary text has none of the families.
LABELS = ("", *NOTICES)

#: Any family's telling words, in a text as it stands.
SIGNS = rf"(?i)\b(?:{'|'.join(TELLING.values())})".replace(" ", "(?:[^a-z0-9]+)").replace("license", "licen[cs]e")
#: A sentence that puts a work under a licence with a name.
GENERAL = (r"(?i)\b(?:licen[cs]ed|released|distributed|available|published) under "
           r"(?:(?:the|this|that|an?|terms|conditions|of|same|following|above) )*+(?!licen[cs])"
           r"(?:[a-z0-9]+(?:[.][0-9]+)* ){1,8}licen[cs]e").replace(" ", "[^a-z0-9.;!?]+")
#: A word, and what lies between words.
SPELLED, APART = "[.]?[a-z0-9]+(?:[.][a-z0-9]+)*", "[^a-z0-9.]+|[.]+(?![a-z0-9])"
#: Between a line's end and a line of white space only.
BREAK = r"(?<=\n)(?=[\x20\t\x0B\f\r]*+\n)"


def words_of(text: Column) -> Column:
    """The words of a text in lower case and one spelling; dots inside a word belong to it."""
    text = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.filter(F.split(text, APART), lambda w: w != "")


def line_ends(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def with_grams(rows: DataFrame) -> DataFrame:
    """Adds ``grams``: the ``words`` and the pairs of neighbours among them."""
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda w, after: F.concat_ws(" ", w, after))
    return rows.withColumn("grams", F.concat("words", pairs))


def grams_among(vocabulary: list[str]) -> Callable[[Column], Column]:
    """A function of texts: those of their words and pairs of neighbours that are in the vocabulary, each once and sorted."""
    known, spelled = frozenset(vocabulary), re.compile(SPELLED)

    @F.pandas_udf("array<string>")
    def held(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> list[str]:
            words = spelled.findall((text or "").lower().replace("licence", "license"))
            pairs = {f"{a} {b}" for a, b in zip(words, words[1:]) if a in known and b in known}
            return sorted(known.intersection(words) | (known & pairs))

        return texts.map(of)

    return held


def known_notices(spark: SparkSession) -> DataFrame:
    """``notice, label, family, words`` of each known notice."""
    rows = [(LABELS.index(f), f, n) for f, own in NOTICES.items() for n in own]
    return (spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "notice int, label int, family string, text string")
            .select("notice", "label", "family", words_of(F.col("text")).alias("words")))


def passages(texts: DataFrame, notices: DataFrame) -> DataFrame:
    """``row, line, first, last, until, family, n_held, held`` wherever most of a notice fits.

    Each word pair that a text shares with a notice says where the notice would
    begin.  Pairs that agree form a stretch; words put in or left out shift the
    rest, so stretches that begin within a notice's length are taken together.
    A second copy begins later than that and is found by itself.
    """
    pair = F.transform("spoken", lambda w, i: F.struct(w["line"].alias("line"), F.concat_ws(
        " ", w["word"], F.get("spoken", i + 1)["word"]).alias("pair")))
    spoken = texts.select("row", F.posexplode(pair).alias("at", "_pair")).select("row", "at", "_pair.*")
    own = F.transform("words", lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1)))
    known = (notices.select("notice", "family", (F.size("words") - 1).alias("n_pairs"), F.posexplode(own).alias("offset", "pair"))
             .where("offset < n_pairs"))
    stretches = (spoken.join(F.broadcast(known), "pair")
                 .groupBy("row", "notice", "family", "n_pairs", (F.col("at") - F.col("offset")).alias("begin"))
                 .agg(F.collect_set("offset").alias("offsets"), F.min("line").alias("line"), F.min("at").alias("first"),
                      F.max("at").alias("end"))
                 .where(F.size("offsets") >= STRETCH * F.col("n_pairs"))
                 .withColumn("place", F.floor(1000 * F.col("begin") / F.col("n_pairs"))))
    order = Window.partitionBy("row", "notice").orderBy("place")
    held = lambda a, b: F.size(F.array_distinct(F.flatten(F.collect_list("offsets").over(order.rangeBetween(a, b)))))
    return (stretches.withColumns({"n_held": held(0, 1000), "without": held(1, 1000),
                                   "last": F.max("end").over(order.rangeBetween(0, 1000))})
            .withColumn("before", F.coalesce(F.max("n_held").over(order.rangeBetween(-1000, -1)), F.lit(0)))
            .withColumn("held", F.col("n_held") / F.col("n_pairs"))
            .where((F.col("held") >= CONFIRMED) & (F.col("n_held") > F.col("without")) & (F.col("n_held") >= F.col("before")))
            .select("row", "line", "first", "last", F.least("last", F.col("first") + F.col("n_pairs")).alias("until"),
                    "family", "n_held", "held"))


def outermost(found: DataFrame) -> DataFrame:
    """Without notices that overlap another one of which more was found."""
    near = Window.partitionBy("row").orderBy("first").rangeBetween(-LONGEST, LONGEST)
    rank = F.struct("n_held", "held", "family", -F.col("first"))
    return (found.withColumn("_rank", rank).withColumn("_near", F.collect_list(F.struct("first", "until", "_rank")).over(near))
            .where(~F.exists("_near", lambda e: (e["first"] <= F.col("until")) & (e["until"] >= F.col("first")) & (e["_rank"] > F.col("_rank"))))
            .drop("_near", "_rank"))


class FamilyClassifier:
    """The trained model and the probability from which it is believed."""

    def __init__(self, counts: CountVectorizerModel, model: LogisticRegressionModel, threshold: float) -> None:
        self.counts, self.model, self.threshold = counts, model, threshold

    def classify(self, rows: DataFrame) -> DataFrame:
        """Adds ``chances``, one for each of ``LABELS``, and ``noticed``: the probability that ``grams`` hold any notice."""
        scored = self.model.transform(self.counts.transform(rows))
        return (scored.withColumn("chances", vector_to_array("probabilities")).withColumn("noticed", 1 - F.get("chances", F.lit(0)))
                .drop("counts", "raw", "probabilities", "prediction"))


def against_none(label: Column) -> Column:
    """Probability of a family against ordinary text alone, so that a paragraph can name several families."""
    chance = F.get("chances", label)
    return F.try_divide(chance, chance + F.get("chances", F.lit(0)))


def learnt_notices(notices: DataFrame) -> list[tuple[int, list[str]]]:
    """Label and different grams of each known notice."""
    return [(r.label, r.grams) for r in with_grams(notices).select("label", F.array_distinct("grams").alias("grams")).collect()]


def sifted(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``row, doc_id, stated, text, number, grams``, from one search of every text.

    A text that may state a licence (``stated``) is one row.  Each paragraph of
    any other has a row without its text: a ``number`` that equal paragraphs
    share and those of its grams that are in the vocabulary.
    """
    stated = F.col("text").rlike(SIGNS) | F.col("text").rlike(GENERAL)
    searched = docs.where("text IS NOT NULL").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", stated.alias("stated"))
    parts = F.when(F.col("stated"), F.array("text")).otherwise(F.split("text", BREAK))
    rows = searched.select("row", "doc_id", "stated", F.explode_outer(parts).alias("part"))
    text, ordinary = F.when(F.col("stated"), F.col("part")), F.when(~F.col("stated"), F.col("part"))
    return rows.select("row", "doc_id", "stated", text.alias("text"), F.xxhash64(ordinary).alias("number"),
                       grams_among(vocabulary)(ordinary).alias("grams"))


def ordinary_paragraphs(sifted_rows: DataFrame) -> DataFrame:
    """``number, grams`` of every different paragraph of the texts that state no licence."""
    return stored(sifted_rows.where(~F.col("stated")).select("number", "grams").distinct(), "ordinary-paragraphs")


def alarm_threshold(scored: DataFrame) -> float:
    """The least step of probability that at most ``FALSE_ALARMS`` of all rows exceed; 0 without rows."""
    counts = dict(scored.groupBy(F.ceil(F.col("noticed") * STEPS).alias("step")).count().collect())
    allowed = FALSE_ALARMS * sum(counts.values())
    for step in sorted(counts, reverse=True):
        allowed -= counts[step]
        if allowed < 0:
            return step / STEPS
    return 0.0


def train(ordinary: DataFrame, own: list[tuple[int, list[str]]], vocabulary: list[str]) -> FamilyClassifier:
    """Learns the families from the notices, by themselves and set into ordinary paragraphs.

    A quarter of the ordinary paragraphs is kept back to set the threshold.
    """
    spark = ordinary.sparkSession
    learnt = ordinary.where("number % 4 != 0")
    one = F.broadcast(spark.createDataFrame([(i, *row) for i, row in enumerate(own)], "notice long, label int, own array<string>"))
    mixed = learnt.join(one, F.pmod("number", F.lit(len(own))) == F.col("notice"))
    rows = (spark.createDataFrame([*own, (0, [])], "label int, grams array<string>").union(learnt.select(F.lit(0), "grams"))
            .union(mixed.select("label", F.array_union("grams", "own"))))
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="counts", binary=True)
    model = LogisticRegression(featuresCol="counts", family="multinomial", elasticNetParam=1.0, regParam=1e-4, maxIter=50,
                               probabilityCol="probabilities", rawPredictionCol="raw").fit(counts.transform(rows))
    untried = FamilyClassifier(counts, model, 0.0).classify(ordinary.where("number % 4 = 0"))
    return FamilyClassifier(counts, model, max(0.5, alarm_threshold(untried)))


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, line, family, probability, held`` for every line in which a licence notice begins.

    Lines count from 0; ``held`` is the share of a known notice's word pairs
    found there, null for the family ``unknown``.  Of notices that overlap, the
    one with most words counts; a line that names two licences one after the
    other has a row for each.  Null and empty texts have no notice.  Repeated
    rows are reported as often as they occur.
    """
    notices = known_notices(docs.sparkSession)
    spoken = F.flatten(F.transform("pieces", lambda piece, k: F.flatten(F.transform(F.split(piece, "\n"), lambda line, i: F.transform(
        words_of(line), lambda w: F.struct(F.struct(k.alias("paragraph"), i.alias("line")).alias("line"), w.alias("word")))))))
    own = learnt_notices(notices)
    vocabulary = sorted({g for _, grams in own for g in grams})
    rows = stored(sifted(docs, vocabulary), "sifted-texts")
    texts = stored(rows.where("stated").select("row", "doc_id", F.split("text", BREAK).alias("pieces")).withColumn("spoken", spoken), "licence-words")

    classifier = train(ordinary_paragraphs(rows), own, vocabulary)
    before = Window.partitionBy("row").orderBy("paragraph").rowsBetween(Window.unboundedPreceding, -1)
    paragraphs = (texts.select("row", "doc_id", F.posexplode("pieces").alias("paragraph", "piece"))
                  .withColumn("start", F.coalesce(F.sum(line_ends(F.col("piece"))).over(before), F.lit(0)))
                  .withColumn("words", words_of(F.col("piece"))))
    noticed = stored(classifier.classify(with_grams(paragraphs)).where(F.col("noticed") >= classifier.threshold)
                     .select("row", "doc_id", "paragraph", "start", "piece", "noticed", "chances"), "noticed-paragraphs")

    telling = F.lit(False)
    for family, pattern in TELLING.items():
        telling |= (F.col("family") == family) & F.array_join("passage", " ").rlike(rf"\b(?:{pattern})")
    passage = F.transform(F.slice("spoken", F.col("first") + 1, F.col("last") - F.col("first") + 2 + AFTER), lambda w: w["word"])
    predicted = (passages(texts.join(noticed.select("row").distinct(), "row", "left_semi"), notices)
                 .withColumn("paragraph", F.col("line.paragraph")).join(noticed.drop("piece"), ["row", "paragraph"])
                 .withColumn("probability", against_none(F.array_position(F.array(*map(F.lit, LABELS)), F.col("family")).cast("int") - 1))
                 .where(F.col("probability") >= classifier.threshold))
    fitting = predicted.join(texts.select("row", "spoken"), "row").withColumn("passage", passage).where(telling).drop("spoken", "passage")
    confirmed = stored(outermost(fitting).groupBy("row", "paragraph", "doc_id", (F.col("start") + F.col("line.line")).cast("int").alias("line"), "family")
                       .agg(F.max(F.struct("n_held", "held", "probability")).alias("best")), "confirmed-notices")
    others = noticed.where(F.col("piece").rlike(GENERAL)).join(confirmed, ["row", "paragraph"], "left_anti")
    opening = F.get(F.split("piece", GENERAL, 2), F.lit(0))
    return confirmed.select("doc_id", "line", "family", "best.probability", "best.held").union(others.select(
        "doc_id", (F.col("start") + line_ends(opening)).cast("int"), F.lit(UNKNOWN), "noticed", F.lit(None).cast("double")))
