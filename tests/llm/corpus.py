"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = {
    "aa": "ka ri to mu na shi ko ya te ro mi su".split(),
    "bb": "sch ein ber ung lich keit ver ach ütz gen ost".split(),
    "cc": "ло ва ни ско при да ше ют ра мо".split(),
}

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row row_key digest node core keys leaks spans rest kept score checksum a.b".split()
)


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = Random(f"{language}-{seed}")
    syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` random words with words that appear in no other text."""
    words = text.split()
    for idx in Random(seed).sample(range(len(words)), num_edits):
        words[idx] = f"edit{seed}x{idx}"
    return " ".join(words)


# Nulls, blanks, duplicate rows and ids, min/max ids, unusual characters and a very long text.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "12 + 34 = ###"),
    (
        904,
        "Ünï ΣΊΣΥΦΟΣ İstanbul 漢字かな 🙂\x00\u00a0no-break\u2003wide\u0085 it's <|endoftext|> x",
    ),
    (905, generate_text(905, 30)),
    (905, generate_text(905, 30)),
    (905, generate_text(906, 30)),
    (None, generate_text(907, 30)),
    (None, None),
    (-(2**63), "a" * 300),
    (2**63 - 1, "a" * 200 + " " + generate_text(905, 30)),
    (908, generate_text(908, 60_000)),
]


def create_documents_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    df = create_df(spark, records, "doc_id long, text string").repartition(3)
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
