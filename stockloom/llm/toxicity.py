"""Score toxicity by weighted lexicon density, and fit the lexicon from labelled documents."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.batches import add_text_columns, create_small_dataframe
from stockloom.llm.keys import uniform
from stockloom.llm.lexicon import Lexicon, Deobfuscator
from stockloom.sources.scratch import materialize_as_parquet

_SMOOTHING_WORDS = (
    100  # Added to every word count to avoid extreme scores for short texts
)
_STEM_LENGTHS = range(4, 9)
_MIN_LIFT = (
    15.0  # Minimum ratio of a term's frequency in toxic text to that in clean text
)
_MIN_REST_LIFT = 5.0
_MIN_EVIDENCE = (
    10.0  # Minimum log-likelihood ratio against equal frequency in both classes
)
_WEAK_TERM_WEIGHT = (
    0.001  # Weight per unit of log-likelihood ratio for words below the thresholds
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its decision threshold: the weight per word at which a text scores 0.5."""

    lexicon: Lexicon
    threshold: float = 0.01


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) columns.

    The score increases with the lexicon weight per word over the full text, without truncation.
    Null and empty texts score 0. Rows are scored independently, so duplicates get equal scores and
    empty input returns an empty result.
    """

    def score_batch(texts: list[str]) -> list[tuple[float]]:
        return [
            (x / (x + model.threshold),)
            for (x,) in _compute_densities(texts, model.lexicon)
        ]

    scored = add_text_columns(docs, text_col, score_batch, "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 4000,
    exceptions: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``sample_per_class`` documents from each class (toxic and clean).

    The lexicon contains the words and stems that are far more frequent in toxic texts, weighted by
    the log of that ratio. Clean words that begin with such a stem are added to ``exceptions``.
    Words with too little evidence get a small weight, which ranks the texts that stay below the
    threshold. All of these are kept, so their number is limited only by the sample.

    Null labels, ids and texts contribute nothing, and a document with several labels is toxic if
    any of them is. If either class has no words, the lexicon is empty and every text scores 0.
    """
    sampled_labels = _sample_labels(
        labels.select(id_col, label_col).toDF("id", "toxic"), sample_per_class
    )
    texts = docs.select(id_col, text_col).toDF("id", "text")
    sample = (
        texts.join(F.broadcast(sampled_labels), "id").select("text", "toxic").distinct()
    )
    sample = materialize_as_parquet(sample, "labelled")

    weights, weak_weights, clean_words = _select_discriminative_terms(
        _count_words_by_class(sample)
    )
    lexicon = Lexicon(weak_weights | weights, [*exceptions, *clean_words])
    if not weights:
        return ToxicityModel(lexicon)
    # Weak terms overfit the sample, so exclude them when calibrating the threshold.
    strong_lexicon = Lexicon(weights, lexicon.exceptions)
    densities = add_text_columns(
        sample,
        "text",
        partial(_compute_densities, lexicon=strong_lexicon),
        "density double",
    )
    histogram = densities.groupBy(F.round("density", 4).alias("density")).agg(
        *_count_by_class()
    )
    return ToxicityModel(
        lexicon, _find_best_threshold(np.array(sorted(histogram.collect())))
    )


def _sample_labels(labels: DataFrame, per_class: int) -> DataFrame:
    """Randomly sample at most ``per_class`` ids per class, pre-filtering before the global sort."""
    deduped = labels.dropna().groupBy("id").agg(F.expr("max(boolean(toxic)) AS toxic"))
    sizes = dict(deduped.groupBy("toxic").count().collect())
    rand = uniform(0, "id")
    toxic, clean = (
        deduped.filter(
            (F.col("toxic") == label) & (rand * sizes.get(label, 0) < 2 * per_class)
        )
        .orderBy(rand)
        .limit(per_class)
        for label in (True, False)
    )
    return toxic.union(clean)


def _compute_densities(texts: list[str], lexicon: Lexicon) -> list[tuple[float]]:
    return [
        (weight / (n_words + _SMOOTHING_WORDS),)
        for weight, n_words in lexicon.weigh(texts)
    ]


def _count_by_class() -> list[Column]:
    return [
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    ]


def _count_words_by_class(sample: DataFrame) -> DataFrame:
    """Count the toxic and clean texts in which each word occurs.

    Occurrences with the same previous and next word are deduplicated. Otherwise near-duplicates of
    one toxic text would put all of its rare words into the lexicon.
    """
    deobfuscate = Deobfuscator()

    def extract_last_contexts(texts: list[str]) -> list[tuple[list[str]]]:
        results = []
        for text in deobfuscate(texts):
            words = text.split(" ")
            context_by_word = dict(zip(words[1:], zip(words[1:], words, words[2:])))
            results.append((list(map(" ".join, context_by_word.values())),))
        return results

    contexts = add_text_columns(
        sample, "text", extract_last_contexts, "uses array<string>"
    )
    contexts = contexts.select("toxic", F.explode("uses").alias("use")).distinct()
    counts = contexts.groupBy(F.substring_index("use", " ", 1).alias("word")).agg(
        *_count_by_class()
    )
    return materialize_as_parquet(counts, "word-counts")


def _select_discriminative_terms(
    words: DataFrame,
) -> tuple[dict[str, float], dict[str, float], list[str]]:
    """Return the weights of strong toxic terms, the weights of weak terms, and the exceptions."""
    sums = [F.sum(name).alias(name) for name in ("in_toxic", "in_clean")]
    total_toxic, total_clean = words.agg(*sums).first()
    if not total_toxic or not total_clean:
        return {}, {}, []

    word = F.col("word")
    toxic = F.col("in_toxic")
    clean = F.col("in_clean")
    stems = (
        F.when(F.length(word) >= n, F.concat(word.substr(1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    )
    candidates = words.withColumn("term", F.explode(F.array(word, *stems))).dropna()

    def compute_llr_term(observed: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    def compute_lift(toxic_count: Column, clean_count: Column) -> Column:
        return toxic_count / (clean_count + 0.5) * (total_clean / total_toxic)

    llr = compute_llr_term(toxic, total_toxic) + compute_llr_term(clean, total_clean)
    lift = compute_lift(toxic, clean)
    is_strong = (lift >= _MIN_LIFT) & (llr >= _MIN_EVIDENCE)
    # A stem only adds the words that are not strong terms themselves, so those must skew toxic too.
    rest_lift = compute_lift(
        *(F.sum(F.when(~is_strong, count)) for count in (toxic, clean))
    )
    terms = candidates.groupBy("term").agg(
        (rest_lift >= _MIN_REST_LIFT).alias("adds"), *sums
    )
    terms = terms.filter(is_strong & (F.col("adds") | ~F.col("term").endswith("*")))
    rows = terms.select("term", toxic, F.log(lift)).collect()
    # A stem is redundant if a stem one letter longer has the same toxic count.
    redundant = {
        (f"{term[:-2]}*", count) for term, count, _ in rows if term.endswith("*")
    }
    weights = {
        term: weight for term, count, weight in rows if (term, count) not in redundant
    }

    selected_terms = create_small_dataframe(
        words.sparkSession, zip(weights), "term string"
    )
    covered = candidates.join(selected_terms, "term")
    clean_words = (
        covered.filter((clean > 0) & (lift < 1)).select("word").distinct().collect()
    )
    weak_terms = words.filter(lift >= _MIN_REST_LIFT).join(
        covered.select("word"), "word", "left_anti"
    )
    weak_weights = (
        weak_terms.filter(toxic > 1).select("word", _WEAK_TERM_WEIGHT * llr).collect()
    )
    return weights, dict(weak_weights), sorted(row.word for row in clean_words)


def _find_best_threshold(histogram: np.ndarray) -> float:
    """Return the threshold with the fewest errors, given sorted (density, toxic, clean) rows."""
    density, toxic, clean = np.vstack([[0, 0, 0], histogram]).T
    errors = (np.cumsum(toxic) - np.cumsum(clean))[:-1]
    cutoffs = (density[:-1] + density[1:]) / 2
    return (
        float(cutoffs[np.argmin(np.where(cutoffs > 0, errors, np.inf))])
        or ToxicityModel.threshold
    )
