"""Synthetic documents for the corpus tests."""

import random

from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic languages, each with its own syllables.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni ma".split(),
    "bb": "sch ung ein ach ver lich ü ß".split(),
    "cc": "eau ois é ment elle ç aux ier".split(),
    "dd": "ра ни ст ов ко ле жи".split(),
    "ee": "山 川 田 人 日 月 水".split(),
    "ff": "ción ñ ado os ue ez ll".split(),
    "gg": "th wh ing ed sh ly ough".split(),
}

# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMNS = "score _spare0 _SPARE1 document words key fingerprint label class host file rate".split()


def prose(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    """Generate deterministic text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(f"{seed}{lang}")

    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    seps = [" "] * 20 + [", ", ". ", ".\n"]
    return (
        "".join(make_word() + rng.choice(seps) for _ in range(num_words)).rstrip(
            " ,.\n"
        )
        + "."
    )


def make_low_quality_text(seed: int) -> str:
    """Generate low-quality text with excess symbols, all caps or a single repeated word."""
    words = prose(seed).split()
    noisy_variants = [f"{word}###" for word in words], [
        f"{word.upper()}!!" for word in words
    ]
    return " ".join((*noisy_variants, words[:1] * 60)[seed % 3])


def edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in each column, empty and very long texts, and duplicates."""
    texts = [
        None,
        "",
        " \t\n",
        "12 + 34",
        "x" * 300_000,
        prose(0, 60_000),
        "🙂 é\x00 A\r\n",
    ]
    rows = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    duplicate = (10, prose(1, lang="bb"), "bb", "web", 5)
    rows_with_nulls = [
        (None, prose(2), "aa", "web", 5),
        (11, prose(3), None, None, None),
    ]
    return [
        *rows,
        duplicate,
        duplicate,
        *rows_with_nulls,
        (12, prose(3), "aa", "web", 5),
    ]


def documents(spark, texts):
    """Build a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_conflicting_columns(df):
    """Add columns to ``df`` whose names collide with those the operators use."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
