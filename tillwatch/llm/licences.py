"""Licence notice detection with a trained paragraph classifier.

A sparse multinomial logistic regression on unigrams and bigrams predicts each paragraph's licence
family. Families are trained on augmented templates, and the ``unknown`` class on hard negatives
and a corpus sample. The probability of ``unknown`` is calibrated on a holdout set. A prediction is
confirmed only if the paragraph also contains most of the n-grams of one of that family's templates.

All paragraphs are scanned using only DataFrame functions and Spark ML. N-grams are filtered to the
template vocabulary before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.basics import sigmoid
from tillwatch.llm.licence_templates import HARD_NEGATIVES, TEMPLATES, Template
from tillwatch.llm.relational import create_literal_table, uniform
from tillwatch.operators.sampling import sample_rows
from tillwatch.workspace import materialize_to_parquet

UNKNOWN = "unknown"
MIN_TEMPLATE_SHARE = 0.6
MAX_BACKGROUND_DOCUMENTS = 2_000

# A blank line, or a line break after a sentence. Other line breaks are treated as line wrapping.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)\s*|\s*\n)"
_WORD_BREAK = r"[^\p{L}\p{N}]+"

# For data augmentation, each example is inserted into each of these contexts.
_CONTEXT_TEMPLATES = (
    "%s",
    "This software is %s.",
    "%s, version 3.",
    "%s 4.0 International License.",
    "Copyright the authors. %s",
    "%s. See the license file for a copy.",
    "The source code is %s 2.0.",
)

# Open licences often follow this phrase and take precedence over it.
_RIGHTS_RESERVED_TEMPLATE = "All rights reserved. %s"

# Word dropout applies to examples with at least this many words.
_LONG_EXAMPLE_WORDS = 16
_WORD_DROPOUT_RATE = 0.15

_HOLDOUT_FRACTION = 0.2
_TRAINING_TASKS = 2


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier and the template n-grams used to confirm its predictions.

    The first entry of ``classes`` is ``unknown``. The sizes of ``vocabulary`` and ``templates``
    depend only on the input templates, not on the corpus. ``slope`` and ``offset`` convert the top
    family's logit margin over ``unknown`` to calibrated log-odds.
    """

    classes: Sequence[str]
    classifier: PipelineModel
    vocabulary: DataFrame
    templates: DataFrame
    slope: float
    offset: float


def train_licence_model(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_background_docs: int = MAX_BACKGROUND_DOCUMENTS,
) -> LicenceModel:
    """Train and calibrate a licence classifier on the templates and sampled corpus negatives.

    Samples one paragraph from each of up to ``max_background_docs`` documents, excluding paragraphs
    that match a template. ``docs`` may be empty.
    """
    spark = docs.sparkSession
    schema = "family: string, text: string"
    positives = create_literal_table(
        spark, [template._asdict() for template in templates], schema
    )
    negatives = create_literal_table(
        spark, [{"family": UNKNOWN, "text": t} for t in HARD_NEGATIVES], schema
    )
    vocabulary = materialize_to_parquet(_build_vocabulary(positives))
    template_ngrams = materialize_to_parquet(
        _extract_known_ngrams(
            positives.withColumn("id", F.xxhash64("text")), ["family", "id"], vocabulary
        )
        .groupBy("family")
        .agg(F.collect_list("grams").alias("wordings"))
    )

    classes = [UNKNOWN, *sorted({template.family for template in templates})]
    augmented = _extract_known_ngrams(
        _augment_examples(positives.union(negatives)), ["family", "id"], vocabulary
    )
    examples = materialize_to_parquet(
        augmented.unionByName(
            _sample_background(docs, max_background_docs, vocabulary, template_ngrams)
        )
        .withColumn("label", F.array_position(F.lit(classes), F.col("family")) - 1)
        .withColumn("held_out", uniform("id") < _HOLDOUT_FRACTION)
        .repartitionById(_TRAINING_TASKS, F.hash("id"))
        .sortWithinPartitions("id")
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=5e-4,
        elasticNetParam=0.5,
        maxIter=40,
        standardization=False,
    )
    vectorizer = CountVectorizer(inputCol="grams", outputCol="features", binary=True)
    classifier = Pipeline(stages=[vectorizer, regression]).fit(
        examples.filter(~F.col("held_out"))
    )
    slope, offset = _calibrate(_classify(examples.filter("held_out"), classifier))
    return LicenceModel(classes, classifier, vocabulary, template_ngrams, slope, offset)


def find_notices(
    docs: DataFrame, model: LicenceModel, min_template_share: float = MIN_TEMPLATE_SHARE
) -> DataFrame:
    """Find paragraphs in ``(doc_id, text)`` with a licence notice probability of at least 0.5.

    Returns ``(doc_id, paragraph, family, probability, template_share, confirmed)``, with zero-based
    paragraph indices. Ties between families are broken by name. Null and empty texts yield no
    notices, long texts are not truncated, input rows are deduplicated, and other columns are ignored.
    """
    paragraphs = docs.select(
        "doc_id", F.xxhash64("text").alias("content"), "text"
    ).select(
        "doc_id",
        "content",
        F.posexplode(_split_paragraphs()).alias("paragraph", "text"),
    )
    ngrams = _extract_known_ngrams(
        paragraphs, ["doc_id", "content", "paragraph"], model.vocabulary
    )
    notice_probability = sigmoid(model.slope * F.col("lead") + model.offset)
    return (
        _classify(ngrams, model.classifier)
        .filter(notice_probability >= 0.5)
        .withColumn("family", F.lit(list(model.classes))[F.col("best_class")])
        .join(F.broadcast(model.templates), "family")
        .withColumn("probability", notice_probability * F.col("best_share"))
        .withColumn("template_share", _max_template_coverage(F.col("wordings")))
        .select("doc_id", "paragraph", "family", "probability", "template_share")
        .withColumn("confirmed", F.col("template_share") >= min_template_share)
    )


def build_licence_report(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each row's most probable confirmed ``licence`` and all its confirmed ``licences``.

    ``licence`` defaults to ``unknown``, and ties go to the earliest paragraph. The join on
    ``doc_id`` is null-safe, so rows with the same id, including null, get the same result.
    """
    notice = F.struct("family", "paragraph", "probability", "template_share")
    licences_by_doc = (
        notices.filter("confirmed")
        .groupBy(F.col("doc_id").alias("licensed"))
        .agg(
            F.min_by(
                notice, F.struct(-F.col("probability"), "paragraph", "family")
            ).alias("best"),
            F.sort_array(F.collect_set("family")).alias("licences"),
        )
    )
    return (
        docs.select("doc_id")
        .join(licences_by_doc, F.col("doc_id").eqNullSafe(F.col("licensed")), "left")
        .select(
            "doc_id",
            F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence"),
            F.coalesce("licences", F.array()).alias("licences"),
            *["best.paragraph", "best.probability", "best.template_share"],
        )
    )


def _split_paragraphs() -> Column:
    return F.split("text", _PARAGRAPH_BREAK)


def _extract_bigrams(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode ``text`` into ``(word, next)`` pairs, where ``next`` is null for the last word."""
    # posexplode_outer avoids an inferred filter that would split each text a second time.
    return (
        df.select(*key_cols, F.split(F.lower("text"), _WORD_BREAK).alias("words"))
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .select(*key_cols, "word", F.get("words", F.col("place") + 1).alias("next"))
    )


def _build_vocabulary(templates: DataFrame) -> DataFrame:
    """Hash the templates' unigrams and bigrams, excluding those with only stop words and numbers."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    is_content_word, next_is_content_word = (
        F.col(name).rlike(r"\p{L}") & ~F.col(name).isin(stop_words)
        for name in ("word", "next")
    )
    is_valid_bigram = (
        (F.col("word") != "")
        & (F.col("next") != "")
        & (is_content_word | next_is_content_word)
    )
    ngrams = F.array(
        F.when(is_content_word, F.xxhash64("word")),
        F.when(is_valid_bigram, F.xxhash64("word", "next")),
    )
    return (
        _extract_bigrams(templates, [])
        .select(F.explode(ngrams).alias("gram"))
        .dropna()
        .distinct()
    )


def _extract_known_ngrams(
    df: DataFrame, key_cols: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Collect each text's distinct in-vocabulary ``grams``. Texts with none are dropped as unknown."""
    ngrams = F.array(F.xxhash64("word"), F.xxhash64("word", "next"))
    return (
        _extract_bigrams(df, key_cols)
        .select(*key_cols, F.explode(ngrams).alias("gram"))
        .join(F.broadcast(vocabulary), "gram", "left_semi")
        .groupBy(*key_cols)
        .agg(F.collect_set(F.hex("gram")).alias("grams"))
    )


def _augment_examples(examples: DataFrame) -> DataFrame:
    """Return ``(family, id, text)`` for each text in each context, with word dropout on long texts."""
    contexts = F.when(
        F.col("family") == UNKNOWN, F.lit(list(_CONTEXT_TEMPLATES))
    ).otherwise(F.lit([*_CONTEXT_TEMPLATES, _RIGHTS_RESERVED_TEMPLATE]))
    words = F.split("text", " ")
    dropout_rate = F.when(
        F.size(words) >= _LONG_EXAMPLE_WORDS, _WORD_DROPOUT_RATE
    ).otherwise(0.0)
    text_after_dropout = F.array_join(
        F.filter(words, lambda _, i: uniform("id", i) >= dropout_rate), " "
    )
    return (
        examples.withColumn("surrounding", F.explode(contexts))
        .withColumn("id", F.xxhash64("text", "surrounding"))
        .select(
            "family", "id", F.printf("surrounding", text_after_dropout).alias("text")
        )
    )


def _sample_background(
    docs: DataFrame,
    max_documents: int,
    vocabulary: DataFrame,
    template_ngrams: DataFrame,
) -> DataFrame:
    """Sample ``(family, id, grams)`` negatives: paragraphs with known n-grams but no template match."""
    sampled_ids = sample_rows(docs.select("doc_id"), "doc_id", max_documents)
    paragraph = F.get(
        _split_paragraphs(), F.pmod(F.hash("doc_id"), F.size(_split_paragraphs()))
    )
    sampled_paragraphs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select(F.xxhash64("doc_id", "text").alias("id"), paragraph.alias("text"))
    )
    all_template_ngrams = template_ngrams.agg(
        F.flatten(F.collect_list("wordings"))
    ).scalar()
    return (
        _extract_known_ngrams(sampled_paragraphs, ["id"], vocabulary)
        .withColumn("wordings", all_template_ngrams)
        .filter(_max_template_coverage(F.col("wordings")) < MIN_TEMPLATE_SHARE)
        .select(F.lit(UNKNOWN).alias("family"), "id", "grams")
    )


def _max_template_coverage(template_ngrams: Column) -> Column:
    """Return the largest fraction of any one template's n-grams found in the row's ``grams``."""
    coverages = F.transform(
        template_ngrams,
        lambda ngrams: F.size(F.array_intersect(ngrams, "grams")) / F.size(ngrams),
    )
    return F.array_max(coverages)


def _classify(df: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Predict the top licence family for each row.

    Adds its class index (``best_class``), its softmax probability among the families
    (``best_share``) and its logit margin over ``unknown`` (``lead``).
    """
    logits = F.col("logits")
    max_logit = F.array_max("families")
    sum_exp = F.aggregate(
        "families", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return (
        classifier.transform(df)
        .withColumn("logits", vector_to_array(F.col("rawPrediction")))
        .withColumn("families", F.slice(logits, 2, F.size(logits)))
        .select(
            *df.columns,
            F.array_position("families", max_logit).cast("int").alias("best_class"),
            (1 / sum_exp).alias("best_share"),
            (max_logit - logits[0]).alias("lead"),
        )
    )


def _calibrate(holdout: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and offset that map ``lead`` to notice log-odds."""
    calibration_df = holdout.select(
        array_to_vector(F.array("lead")).alias("features"),
        F.signum("label").alias("label"),
    )
    calibrator = LogisticRegression(regParam=0.001, maxIter=10).fit(calibration_df)
    return float(calibrator.coefficients[0]), calibrator.intercept
