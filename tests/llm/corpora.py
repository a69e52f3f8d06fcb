"""Synthetic text generators and edge-case rows. All words are made up for the tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillguard.session import create_small_df

SYLLABLES = {
    "ka": "ka ki ko ta ti to ma mi mo na ni no ra ri ro sa si so".split(),
    "zu": "zü sch ung bre gel wur pfe öst heit lach dru berg".split(),
    "ел": "да не по ве ли ск ой ра ни ель ов ит".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !",
    "🙂\x00é",
    "x" * 70_000,
    "ka mi " * 40_000,
    "ka",
    "ka",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """row id a b key set block unit place count label score length piece offset group
    language masked matches row_key rank vector digest payload lines outline original""".split()


def random_words(random: Random, count: int, language: str = "ka") -> list[str]:
    """Generate random words, where short words repeat often and long words rarely."""
    lengths = random.choices([1, 2, 3, 4], k=count)
    return [
        "".join(random.choices(SYLLABLES[language], k=length)) for length in lengths
    ]


def prose(random: Random, count: int, language: str = "ka") -> str:
    return " ".join(random_words(random, count, language))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame in up to 3 partitions, adding conflicting columns."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


def create_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return create_small_df(spark, enumerate(labels), "doc_id bigint, label int")


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]
