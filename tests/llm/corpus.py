"""Helpers for generating synthetic multilingual text and small document DataFrames."""

import random

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": "sk ør vin ga rd ho lm fj el bj".split(),
    "south": "ma ri lu na po te ca bo se di".split(),
    "east": "ко ло да ми ру ны ша те во зи".split(),
}


def generate_text(seed, num_words, language="south"):
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits, replacement=None):
    """Replace ``num_edits`` randomly chosen words, using unique placeholders by default."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = replacement or f"x{seed}x{index}"
    return " ".join(words)


def make_documents(spark, texts):
    """Build a document DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_extra_columns(df, *names):
    """Add literal string columns, each containing its own name."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))
