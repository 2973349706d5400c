"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnworks.sources.inputs import create_literal_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
EDGE_CASE_TEXTS = [None, "", " ", "\n\n", "?!", "😀", "\x00", "漢字かな", "one"]


def words(count: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def make_prose(count: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate ``count`` random words, grouped into sentences of up to eight words."""
    random_words = words(count, seed, syllables)
    return " ".join(
        " ".join(random_words[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def evaluate_column(
    spark: SparkSession, texts: Iterable[str | None], column: Column
) -> list:
    """Evaluate ``column`` for each text and return the values in input order."""
    result_df = make_documents_df(spark, texts).select("doc_id", column.alias("value"))
    return result_df.toArrow().sort_by("doc_id")["value"].to_pylist()
