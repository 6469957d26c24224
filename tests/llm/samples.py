"""Small corpora for tests. All texts, including the toxic examples, are synthetic."""

from __future__ import annotations

import os
import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.tokens import DEFAULT_VOCABULARY
from tests.builders import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "one two three four",
    "Éte\xa0été ß 漢字 🙂🙂 \x00\x1c\x85",
    "12345 !!! #*$%&|<>",
    "same " * 300,
    "x" * 5_000,
    "line\n\nline\nline \n \n \nline\r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt anchor block bucket component_id count doc end first found kept left length n_shingles"
    " offset place root score sequence_id size spans start toxic words"
).split()


def words(
    rng: random.Random, count: int, syllables: str = "ba ko mi ru te sé lo nü"
) -> list:
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, **options: str) -> str:
    return " ".join(words(rng, count, **options))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def assign_random_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Key the texts by unique random IDs, including negative values and values beyond 32 bits."""
    return dict(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


def make_documents(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and the conflicting columns."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).coalesce(3)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def vocabulary_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    encodings = _load_reference_tokenizer().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@cache
def _load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())
