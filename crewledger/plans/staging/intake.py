"""Ingest spreadsheet lines into the staging table: typed, but not cleansed or deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cells import get_cell_violation, parse_cell
from crewledger.operators.frames import split_by_reason
from crewledger.operators.joins import join_salted
from crewledger.operators.running import sum_before, with_running_aggregates
from crewledger.runtime import run_concurrently, freeze
from crewledger.sources.database import Draft, open_draft, read_table
from crewledger.sources.delimited import MALFORMED_LINE, read_delimited
from crewledger.spec import Field
from crewledger.tables import SHEET, SHEET_HEADERS, STAGING

REJECTED_LINES = "rejected_lines"
REJECTED_BATCH_LINES = "rejected_batch_lines"
STAGED_BATCHES = "staged_batches"


def split_lines(lines: DataFrame, *extra_fields: Field) -> tuple[DataFrame, DataFrame]:
    """Split lines of raw string cells into typed staging rows and rejected lines.

    A line with any invalid cell is rejected with its raw values and ``reasons`` such as
    ``hire_dt:bad_date``. ``extra_fields`` are validated and parsed too; other columns pass through.
    """
    fields = (*extra_fields, *STAGING.fields)
    valid, rejected = split_by_reason(lines, _line_rejection_reasons(lines, fields))
    return valid.withColumns(_parse_cells(fields)).drop(MALFORMED_LINE), rejected


def stage_files(
    draft: Draft, path: str, numbered: bool = False, **dialect
) -> DataFrame:
    """Overwrite the staging table with the delimited exports under ``path``, and return it.

    The files have the 15 spreadsheet headers, preceded by ``line_id`` if ``numbered`` is set.
    Invalid lines are written to the ``rejected_lines`` table. ``dialect`` is passed to
    ``read_delimited``. Each file is parsed only once.
    """
    extra_fields = [SHEET.field("line_id")] if numbered else []
    headers = {field.name: field.name for field in extra_fields} | SHEET_HEADERS
    lines = read_delimited(draft.spark.read, path, headers, **dialect)
    fields = (*extra_fields, *STAGING.fields)
    validated = lines.withColumn("reasons", _line_rejection_reasons(lines, fields))
    raw = F.when(F.isnotnull("reasons"), F.struct(*validated.columns))
    parsed = validated.withColumns(_parse_cells(fields) | {"raw": raw})
    staged, rejected = draft.replace_sifted(
        STAGING, parsed, "raw", [field.name for field in extra_fields]
    )
    draft.replace(REJECTED_LINES, rejected)
    return staged.select(*headers)


def append_batches(draft: Draft, sheet: DataFrame) -> DataFrame:
    """Append batches that have not been staged yet, and return the ledger of all batches.

    The ledger accounts for every line. It is published together with the rows, which makes
    resubmitting a batch idempotent.
    """
    if draft.has(STAGED_BATCHES):
        sheet = join_salted(
            sheet, draft.read(STAGED_BATCHES), ["batch_id"], "left_anti", "line_id"
        )
    existing_count = draft.read(STAGING).count() if draft.has(STAGING) else 0
    valid, rejected = split_lines(sheet.select(*SHEET.columns))
    run_concurrently(
        draft.spark,
        [
            lambda: draft.append(STAGING, valid),
            lambda: draft.append(REJECTED_BATCH_LINES, rejected),
            lambda: draft.append(
                STAGED_BATCHES, _build_batch_ledger(sheet, existing_count)
            ),
        ],
    )
    return draft.read(STAGED_BATCHES)


def stage_sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source lines that conform to the staging schema, parsed as staging rows."""
    valid, _ = split_lines(read_table(spark, folder, SHEET))
    return valid.select("line_id", *STAGING.columns)


def stage_append_batches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the source batches to staging, and return staged and rejected counts per batch."""
    draft = open_draft(spark, folder, output)
    ledger = append_batches(draft, draft.read(SHEET))
    draft.publish()
    return ledger


def _parse_cells(fields: tuple[Field, ...]) -> dict[str, Column]:
    return {field.name: parse_cell(F.col(field.name), field) for field in fields}


def _line_rejection_reasons(lines: DataFrame, fields: tuple[Field, ...]) -> Column:
    violations = [
        F.concat(F.lit(f"{field.name}:"), get_cell_violation(F.col(field.name), field))
        for field in fields
    ]
    if MALFORMED_LINE in lines.columns:
        violations.insert(0, F.when(F.col(MALFORMED_LINE).isNotNull(), MALFORMED_LINE))
    return F.nullif(F.concat_ws(",", *violations), F.lit(""))


def _build_batch_ledger(sheet: DataFrame, existing_count: int) -> DataFrame:
    staged_count = F.col("staged_rows")
    batches = freeze(
        sheet.groupBy("batch_id").agg(
            F.count("*").alias("line_count"),
            F.count_if(_line_rejection_reasons(sheet, STAGING.fields).isNull()).alias(
                "staged_rows"
            ),
        )
    )
    aggregates = {"earlier_rows": sum_before(staged_count)}
    return with_running_aggregates(batches, [], [F.col("batch_id")], aggregates).select(
        "batch_id",
        "line_count",
        "staged_rows",
        (F.col("line_count") - staged_count).alias("rejected_rows"),
        (F.col("earlier_rows") + staged_count + existing_count).alias(
            "staging_rows_after"
        ),
    )
