"""Test helpers that provide synthetic text in a few artificial languages, plus edge-case strings."""

import re
import string

from firnline.llm.frames import WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "north": ["ka", "lo", "mi", "tu", "ne", "ra", "si", "vo", "hä", "kk"],
    "south": ["be", "do", "ga", "ñu", "za", "que", "ll", "ro", "mi", "es"],
    "east": ["жи", "да", "ко", "ну", "ве", "сто", "ль", "пр"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "a\x00b\u00a0c\u2028d\x1ce",
    "😀 漢字 e\u0301 İ ß",
    "▁ ▁▁a  b ",
]


def generate_text(rng, n_words, language="north"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng, text, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced by random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def tokenize_lowercase(text):
    return re.findall(
        WORD_PATTERN,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
