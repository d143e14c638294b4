"""Jobs that run the text operators with default parameters on the tables in a corpus folder.

A corpus folder contains ``documents.parquet`` (doc_id, text, lang), ``pages.parquet`` (page_id,
url, html) and ``benchmark.parquet`` (item_id, text). Jobs whose results can be fully or partly
expressed in SQL have a corresponding DuckDB query next to this module.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.llm.columns import sanitize_text
from crewledger.llm.decontamination import flag_contamination
from crewledger.llm.dedup import near_duplicate_classes
from crewledger.llm.extraction import extract_main_text
from crewledger.llm.language import identify_languages, train_identifier
from crewledger.llm.licenses import scan_licenses
from crewledger.llm.packing import pack_pieces
from crewledger.llm.quality import clean_documents
from crewledger.llm.sharding import assign_shards
from crewledger.llm.tokens import tokenize_pieces
from crewledger.llm.warc import PAGE_ID_HEADER, read_warc, write_warc
from crewledger.operators.joins import join_salted
from crewledger.runtime import freeze, new_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

_EVALUATION_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packing_plan(
    docs: DataFrame,
    tokenizer_file: str = PACKING_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Assign document pieces to sequences, replacing their token IDs with a checksum."""
    pieces = tokenize_pieces(docs, tokenizer_file, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_plan(read_table(spark, folder, "documents"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` from training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _EVALUATION_FOLDS
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(0)
    )
    return identify_languages(
        docs, train_identifier(docs.filter(~F.col("held_out")))
    ).select("doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-matching item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, folder, "benchmark")).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the known licenses that each document matches in full or contains."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality metrics, removed line counts and the filter result for each document."""
    cleaned = clean_documents(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    with_length = cleaned.withColumn("clean_chars", F.length("clean_text").cast("long"))
    return with_length.drop("text", "clean_text")


def archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating large payloads, and list the written records.

    Revisit records take their size, digest and ``refers_to`` page from the response they reference.
    The job fails on a corrupt record. Without ``output``, it writes to a scratch folder.
    """
    output = output or new_scratch_folder(spark)
    write_warc(read_table(spark, folder, "pages"), output)
    record_error = F.raise_error(F.concat_ws(": ", "path", "offset", "error"))
    records = freeze(
        read_warc(spark, output).select(
            F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            F.when(F.isnull("error"), F.col("record_type"))
            .otherwise(record_error)
            .alias("record_type"),
            F.coalesce("refers_to", "record_id").alias("response"),
        )
    )
    is_response = F.col("record_type") == "response"
    responses = records.filter(is_response)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter(~is_response).select("page_id", "record_type", "response")
    resolved = join_salted(revisits, originals, ["response"])
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def shard_documents(
    spark: SparkSession, folder: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into shards with equal row counts, setting ``law`` to ``rows``.

    ``size`` is the text length in bytes plus one separator. With this strategy, adding a shard
    would redistribute rows across all shards, so ``grown_shard`` is null.
    """
    text_bytes = sanitize_text("text").cast("binary")
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        freeze(doc_metadata), doc_metadata.columns, shards, seed
    ).select(
        *doc_metadata.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
