"""From raw documents to packed training sequences, in five stages.

Each stage reads the previous stage's output. All but the last preserve the input columns. Each
result is checkpointed to Parquet and read back, so earlier stages are never recomputed and losing
an executor only requires retrying its running tasks.

In every stage, texts are processed without truncation, empty input gives empty output, a null
``doc_id`` is a valid id, and extra columns pass through regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import build_session
from crewledger.llm.batches import small_batches
from crewledger.llm.columns import restore_input_columns, with_working_columns
from crewledger.llm.decontamination import decontaminate
from crewledger.llm.dedup import remove_near_duplicates
from crewledger.llm.jobs import packing_plan, read_table
from crewledger.llm.language import identify_languages, train_identifier
from crewledger.llm.quality import clean_documents
from crewledger.runtime import new_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest.

    Null and empty texts are rejected. Duplicate rows are preserved.
    """
    valid_df = clean_documents(with_working_columns(docs, text=F.col("text"))).filter(
        "kept"
    )
    return restore_input_columns(
        valid_df, text=F.col("clean_text"), n_chars=F.length("clean_text").cast("long")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier, drop documents it rejects, and set ``lang`` to the prediction.

    Null, empty and letterless texts are dropped. Rows with a null ``lang`` get a prediction but are
    excluded from training. Ties are broken by language name. Duplicate rows are preserved.
    """
    predictions_df = identify_languages(
        with_working_columns(docs, text=F.col("text")), train_identifier(docs)
    )
    return restore_input_columns(
        predictions_df.filter(~F.col("rejected")), lang=F.col("lang_pred")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster.

    Null and empty texts form one cluster. Duplicate rows collapse to one; text hash breaks id ties.
    """
    return remove_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are uncontaminated. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of the remaining documents to a training sequence.

    A null or empty text is one end token. Duplicate rows and equal-length chunks each get a slot.
    """
    # Earlier stages have grown the JVM heaps, leaving little off-heap memory for Arrow batches.
    with small_batches(spark):
        return packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to a new directory.

    Results go under ``output_dir``, which defaults to the session's shared scratch space.
    """
    output_dir = output_dir or new_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of every stage")
    options = parser.parse_args()
    run(build_session(), options.corpus, options.output)
