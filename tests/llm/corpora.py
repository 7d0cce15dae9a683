"""Small synthetic test corpora. None of the texts, pages or addresses here is real."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = """key words failed n_tokens ids start bytes carried document score rank digest
    node region spans kept place rest payload original cells leader term listed harmless""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's  Two\twords\r\n",
    "naïve ΟΔΟΣ İstanbul 日本語 🙂 e\u0301 a\xa0b\u2003c \x00 \x1c\x85 <|endoftext|> 12,345.6",
    "ab" * 3000,
]

SYNTHETIC_TOXIC_PHRASE = "Zörk, (grümp)!"


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du é"
) -> str:
    """Generate seeded random pseudo-words in lines of varying length."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        + rng.choice(" " * 14 + "\n")
        for _ in range(num_words)
    ).strip()


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.getrandbits(24)}"
    return " ".join(words)


def labelled_corpus() -> tuple[list[tuple[int, str]], list[tuple[int, int]]]:
    """Return document rows and their toxicity labels.

    Every tenth document is toxic: the next document's text plus the synthetic toxic phrase.
    """
    labels = [(n, int(n % 10 == 0)) for n in range(60)]
    rows = [
        (n, f"{generate_text(n + toxic, 80)} {SYNTHETIC_TOXIC_PHRASE * toxic}")
        for n, toxic in labels
    ]
    return rows, labels


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case and very long texts, null, negative and duplicate ids, and duplicate rows."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, generate_text("long", 30_000)),
        (None, generate_text("nameless", 70)),
        (None, None),
        (-5, generate_text("negative", 70)),
        (9101, generate_text("first version", 70)),
        (9101, generate_text("second version", 70)),
        (9102, generate_text("twice", 70)),
        (9102, generate_text("twice", 70)),
    ]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns to check that operators handle name collisions."""
    extra_columns = {name: F.lit(name) for name in [*CLASHING_NAMES, "odd.name"]}
    return spark.createDataFrame(rows, schema).withColumns(extra_columns)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))
