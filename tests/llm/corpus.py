"""Helpers for building small test corpora. All text, names and addresses are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators also use, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = "doc row key count line lines numbers host path kept ids queue page nodes score folder is_first".split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en".split(),
    "de": "en ch ge ung sch keit ver zu ä ü ß au".split(),
}
_STOP_WORDS = {
    "en": "the of and to in is it a".split(),
    "de": "der die und das von zu mit für".split(),
}


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of stop words and random words, deterministically for a given seed."""
    rng, sentences = random.Random(seed), []

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))

    while num_words > 0:
        length = min(rng.randint(5, 14), num_words)
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        num_words -= length
    return " ".join(sentences)


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples and add ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (*row, *("en", "src")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, full_rows).coalesce(3)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in collect_records(df)}
