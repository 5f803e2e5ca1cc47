"""Helpers for generating synthetic text and document DataFrames."""

import random
import re
from collections.abc import Iterable
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
BENCHMARK = "item_id bigint, text string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing ly".split(),
    "de": "sch ein ung ver ge be ie ch keit lich ü ö au zu".split(),
    "fi": "kka ssa lla ää yö ki tu mi nen vat ja hä ry po".split(),
}


@cache
def _build_vocabulary(lang: str) -> tuple[list[str], list[float]]:
    rng = random.Random(lang)
    vocabulary = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(3000)
    ]
    return vocabulary, list(accumulate(1 / rank for rank in range(3, 3003)))


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    vocabulary, cum_weights = _build_vocabulary(lang)
    return rng.choices(vocabulary, cum_weights=cum_weights, k=num_words)


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the word list with random substitutions, deletions and insertions."""
    result = list(original)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(result)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        result[index : index + num_removed] = words(rng, num_added)
    return result


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential ids starting at 0."""
    rows = [(i, text, lang, "web", len(text or "")) for i, text in enumerate(texts)]
    return make_df(spark, rows, DOCUMENTS).repartition(3, "doc_id")


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])
