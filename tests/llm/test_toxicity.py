"""Test lexicon matching and training. The toxic terms and their obfuscations are synthetic."""

import random
from fnmatch import fnmatchcase

import pytest

from stockloom.llm.lexicon import Lexicon
from stockloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)

LEXICON = Lexicon(
    {
        "slimeball": 2.0,
        "goose": 1.0,
        "silly goose": 5.0,
        "nitwit*": 3.0,
        "sot": 4.0,
        "fail": 6.0,
    },
    exceptions=["goose down", "nitwitch"],
)
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You SLIMEBALL!", 2),
        ("5l1m3b4ll", 2),
        ("$limeb@11", 2),
        ("slimeball$$$", 2),
        ("ѕlіmеbаll", 2),
        ("ｓｌｉｍｅ\u200b𝐛𝐚𝐥𝐥", 2),
        ("goose goose,goose", 3),
        ("mongoose gooseberry", 0),
        ("silly \n goose", 5),
        ("a goose-down pillow, you goose", 1),
        ("nitwit nitwits nitwitch", 6),
        ("room 507", 0),
        ("you 50t", 4),
        ("fall", 0),
        ("fa11", 6),
        ("nítwit ni\u0301twit", 6),
        ("n!tw!t! Goose!", 4),
    ],
)
def test_matching_handles_obfuscation_and_respects_exceptions(text, weight):
    assert LEXICON.weigh([text])[0][0] == weight


def test_accented_entry_does_not_match_unaccented_word():
    results = Lexicon({"bañal": 1.0}).weigh(["banal", "BAÑAL", "ban\u0303ál"])
    assert [weight for weight, _ in results] == [0, 1, 1]


def test_weights_match_brute_force_search():
    rng = random.Random(0)
    vocabulary = (
        "goose silly down nitwit nitwitch nitwits sot so fail fall mongoose".split()
    )
    entries = LEXICON.weights | dict.fromkeys(LEXICON.exceptions, 0)
    for tokens in (rng.choices(vocabulary, k=n % 25) for n in range(500)):
        matches = {
            (start, stop): weight
            for entry, weight in entries.items()
            for start in range(len(tokens))
            if fnmatchcase(
                " ".join(tokens[start : (stop := start + len(entry.split()))]), entry
            )
        }
        nested_spans = {
            (a, b)
            for a, b in matches
            for c, d in matches
            if c <= a < b <= d and d - c > b - a
        }
        expected = sum(
            weight for span, weight in matches.items() if span not in nested_spans
        )
        assert LEXICON.weigh([" ".join(tokens)]) == [(expected, len(tokens))]


def test_small_training_set_still_ranks_toxic_texts_first(spark):
    texts = [f"word{n} zonk" if n % 10 == 0 else f"word{n} fine" for n in range(40)]
    docs_df = make_documents(spark, texts)
    labels = [(n, int(n % 10 == 0)) for n in range(20)]
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert collect_sorted(scored_df.filter("score > 0"), "doc_id") == [
        (0,),
        (10,),
        (20,),
        (30,),
    ]


def test_scores_reflect_toxic_term_density_over_full_text(spark):
    long_text = generate_text(0, 50_000)
    texts = [
        None,
        "",
        "slimeball",
        "slimeball",
        f"{long_text} slimeball",
        long_text + " slimeball" * 500,
    ]
    scored_df = score_toxicity(
        with_extra_columns(make_documents(spark, texts), "score"),
        ToxicityModel(LEXICON),
    )
    _, scores, predicted = zip(*collect_sorted(scored_df.drop("text")))
    assert predicted == (0, 0, 1, 1, 0, 1)
    assert scores[:2] == (0, 0) and scores[2] == scores[3] < 1 and 0 < scores[4] < 0.01
    assert score_toxicity(make_documents(spark, []), ToxicityModel(LEXICON)).isEmpty()


def test_fitted_lexicon_generalizes_to_held_out_documents(spark):
    def make_text(n):
        clean_text = generate_text(n, 40 + 7 * (n % 40))
        toxic_term = f"grumb{n}" if n % 10 else "zonk"
        if n % 5 == 0:
            return replace_random_words(clean_text, n, 2 + n % 40 // 8, toxic_term)
        return (
            replace_random_words(clean_text, n, 1, "grumble") if n == 1 else clean_text
        )

    # Near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    near_duplicates = [
        replace_random_words(make_text(5), seed, 1) for seed in range(30)
    ]
    docs_df = make_documents(
        spark, [*map(make_text, range(500)), "grumble grumble", None, *near_duplicates]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (n, 1) for n in range(501, 532)
    ]
    labels += [(None, 1), (400, None), (0, 0), (1, 0)]
    model = fit_toxicity(
        with_extra_columns(docs_df, "toxic", "id"), make_df(spark, LABEL_SCHEMA, labels)
    )

    predictive_terms = [
        term for term, weight in model.lexicon.weights.items() if weight > 0.05
    ]
    assert predictive_terms and all(
        term.startswith(("grum", "zonk")) for term in predictive_terms
    )
    held_out_df = score_toxicity(docs_df.filter("doc_id BETWEEN 400 AND 500"), model)
    assert collect_sorted(held_out_df.filter("predicted = 1"), "doc_id") == list(
        zip(range(400, 500, 5))
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_score_is_zero_when_labels_lack_a_class(spark, labels):
    docs_df = make_documents(spark, ["zonk zonk"])
    model = fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert collect_sorted(score_toxicity(docs_df, model), "score") == [(0,)]
