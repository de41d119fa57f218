"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

The metrics follow Rae et al. 2021. All are built-in expressions over a single document's text, so
the filter runs in the scan stage with no shuffle, join or Python worker.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and as at be by for have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se un una y",
    "fr": "dans de des du en est et la le les par pas pour que qui sur un une",
}
ALL_STOP_WORDS = tuple(sorted(set(" ".join(STOP_WORDS.values()).split())))

COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_stop_words",
    "n_letterless_words",
    "n_capital_runs",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "capital_runs_per_word": ("n_capital_runs", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """The inclusive range of allowed values for one quality metric.

    ``measure`` is a name from ``COUNT_METRICS`` or ``RATIO_METRICS``. If ``langs`` is set, the rule
    applies only to documents in those languages.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    langs: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.measure not in (*COUNT_METRICS, *RATIO_METRICS):
            raise ValueError(f"Unknown measure: {self.measure}")
        if None not in (self.low, self.high) and self.low > self.high:
            raise ValueError(
                f"No {self.measure} lies between {self.low} and {self.high}"
            )


DEFAULT_RULES = (
    QualityRule("n_words", low=50),
    QualityRule("mean_word_length", low=3, high=12),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("repeat_word_share", high=0.5),
    QualityRule("stop_word_share", low=0.03, langs=tuple(STOP_WORDS)),
    QualityRule("letterless_word_share", high=0.2),
    QualityRule("capital_runs_per_word", high=0.4),
    QualityRule("dup_line_share", high=0.3),
    QualityRule("bullet_line_share", high=0.9),
    QualityRule("ellipsis_line_share", high=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add the ``COUNT_METRICS``, ``failed_rules`` (metric names, in rule order) and ``kept``.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once. A stop
    word matches as given, capitalised or uppercased, but not with punctuation attached.

    A null or blank text has no words. Its ratios are null, so it passes every ratio rule. A null
    or missing language matches no rule's ``langs``. Texts are never truncated. Rows are evaluated
    independently, so duplicate rows get identical results and empty input produces empty output.
    Existing columns with the output names are replaced and all others are preserved.
    """
    lang = docs[lang_col] if lang_col in docs.columns else F.lit(None).cast("string")
    case_variants = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }
    counts = _compute_counts(
        F.coalesce(docs[text_col], F.lit("")), sorted(case_variants)
    )

    def apply_rules(metrics: Column) -> Column:
        violations = (
            F.when(_violates_rule(rule, metrics, lang), rule.measure) for rule in rules
        )
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return F.struct(
            *(metrics[name].alias(name) for name in COUNT_METRICS),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    # A single-row generator stops Spark from copying the expression into every downstream filter.
    passthrough_cols = docs.drop(*COUNT_METRICS, "failed_rules", "kept").columns
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in passthrough_cols)
    return docs.select(
        *quoted_cols, F.inline(F.transform(F.array(counts), apply_rules))
    )


def count_rejections_by_rule(evaluated_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the documents each ``rule`` rejects, and how many of those fail no other rule."""
    is_only_failure = (F.size("failed_rules") == 1).alias("alone")
    violations = evaluated_df.select(
        *group_cols, F.explode("failed_rules").alias("rule"), is_only_failure
    )
    return violations.groupBy(*group_cols, "rule").agg(
        F.count("*").alias("rejected"), F.count_if("alone").alias("rejected_alone")
    )


def _violates_rule(rule: QualityRule, counts: Column, lang: Column) -> Column:
    if rule.measure in RATIO_METRICS:
        value = F.try_divide(*(counts[name] for name in RATIO_METRICS[rule.measure]))
    else:
        value = counts[rule.measure]
    out_of_range = (value < F.lit(rule.low)) | (value > F.lit(rule.high))
    return (
        out_of_range
        if rule.langs is None
        else out_of_range & lang.isin(list(rule.langs))
    )


def _compute_counts(text: Column, stop_words: list[str]) -> Column:
    """Return a struct of the ``COUNT_METRICS``. Whitespace in Java regexes is ASCII-only."""
    padded_text = F.concat(F.lit(" "), text)

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]

        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_letterless_words": F.regexp_count(
                padded_text, F.lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}++")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•‣◦]"),
            "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*+\z"),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_METRICS)
        )

    words = F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _evaluate_once(
        F.struct(words.alias("words"), lines.alias("lines")), build_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, using an O(n log n) sort to avoid O(n^2) work.

    All n-grams are sorted as integer keys that pack their hash and position. Only those that share
    a hash are then rebuilt as strings and sorted again, which rules out hash collisions.
    """

    def encode_key(ngram: Column, pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(ngram), 32).bitwiseOR(pos.cast("long"))

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = F.concat_ws(
            " ", *(words[pos + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram.alias("window"), pos.alias("at"))

    n_ngrams = F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, 1 + offset, n_ngrams) for offset in range(_WINDOW_WORDS))
    )
    candidate_keys = _find_duplicates(
        F.transform(ngrams, encode_key), lambda key: F.shiftright(key, 32)
    )
    starts = _find_duplicates(
        F.transform(F.array_distinct(candidate_keys), decode_key), lambda x: x["window"]
    )["at"]
    covered = F.flatten(
        F.transform(starts, lambda pos: F.sequence(pos, pos + _WINDOW_WORDS - 1))
    )
    return F.size(F.array_distinct(covered))


def _find_duplicates(values: Column, key_func: Callable[[Column], Column]) -> Column:
    """Return the values that share a key with another value. Some may be returned twice.

    ``key_func`` must extract the leading sort key, so that sorting makes duplicates adjacent.
    """

    def pair_if_equal(left: Column, right: Column) -> Column:
        return F.when(key_func(left) == key_func(right), F.array(left, right))

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        pairs = F.zip_with(
            sorted_values,
            F.slice(sorted_values, 2, F.size(sorted_values)),
            pair_if_equal,
        )
        return F.flatten(F.array_compact(pairs))

    return _evaluate_once(F.sort_array(values), find_adjacent_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
