"""Helpers for building test documents. All text is synthetic."""

import random
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.runtime import create_small_dataframe

Document = tuple[int | None, str | None]

SYLLABLES = {
    "en": "th ing er an wh ou st ble".split(),
    "de": "sch ung keit ü ein pf tz ach".split(),
    "ru": "ст но ва ли пр то ен ка".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc doc_order text_hash copies shard start end spans data score lang_pred mixture ids length "
    "offset set_id root first salt digest name payload vector list_id rank id"
).split() + ["odd.name"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "two Words",
    "\0 nul\0 é😀語   no \n\nbreak   x \x1c \x85 y",
    "It's  <|endoftext|>, 1234 ...  and.\n\n\tΣ ΟΔΟΣ. İ é ",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with random words replaced or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_documents(first_id: int = 1000) -> list[Document]:
    """Return edge-case and very long texts, duplicate rows, and null, negative or duplicate IDs."""
    duplicate_row = (first_id - 1, generate_text(901, 60))
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(900, 30_000)], first_id),
        *[duplicate_row] * 3,
        (first_id - 1, generate_text(902, 40)),
        (-5, generate_text(903, 40)),
        (None, generate_text(904, 40)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a documents DataFrame that includes the conflicting columns."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    return with_conflicting_columns(df)


def run_cases_concurrently(
    run: Callable[..., Any], **cases: tuple
) -> Iterator[Callable[[str], Any]]:
    """Yield a by-name result lookup for a fixture. Cases run concurrently, as each leaves most cores idle."""
    with ThreadPoolExecutor(len(cases)) as pool:
        futures = {name: pool.submit(run, *args) for name, args in cases.items()}
        yield lambda name: futures[name].result()
