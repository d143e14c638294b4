"""Builders for small test corpora. All text is synthetic, generated from made-up syllables."""

import random
from collections.abc import Iterable
from importlib import resources
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "ka ro mi tu sen lo pa ni ver da".split(),
    "bb": "sch ung ei ßt keit ö zu berg ach ü".split(),
    "cc": "ción ña rr ez llo que ado í bo ja".split(),
    "unseen": "щи жо вы ть ра ню дё фу ль ми".split(),
}


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    """Generate random ten-word sentences, with a newline after every third sentence."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(
            word
            + (".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(parts).rstrip(". \n") + "."


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with intermediate and output columns."""
    extra_columns = ("row", "_place", "_salt", "document", "key", "a.b", *names)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def write_table(data_dir: Path, name: str, rows: Iterable[tuple], schema: str) -> str:
    pq.write_table(arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def read_sql_file(name: str) -> str:
    return (resources.files("crewledger.llm") / f"{name}.sql").read_text(
        encoding="utf-8"
    )
