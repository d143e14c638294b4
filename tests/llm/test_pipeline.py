import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crewledger.llm.jobs import read_table
from tests.llm.corpus import (
    collect_by_id,
    replace_random_words,
    generate_text,
    table,
    write_table,
)

# The last three column names deliberately collide with operator output columns.
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "kept string, score string, row string"
)
ITEMS_SCHEMA = "item_id long, text string"


def document(doc_id, text, lang="aa"):
    return (doc_id, text, lang, None, len(text or ""), "k", "s", "r")


def test_each_stage_removes_expected_documents(spark, tmp_path, output):
    benchmark_text = generate_text(900, 30)
    rows = [
        *(document(n, generate_text(n, 300)) for n in range(60)),
        document(60, f"Home\n{generate_text(60, 300)}", None),
        document(61, generate_text(61, 5000)),
        document(None, generate_text(62, 300)),
        *[
            document(70, None),
            document(71, ""),
            document(72, generate_text(72).replace(" ", " | ")),
        ],
        document(80, generate_text(80, 300, "unseen"), None),
        *[document(0, generate_text(0, 300)), document(90, generate_text(1, 300))],
        document(91, replace_random_words(generate_text(2, 300), 0, 1)),
        document(95, f"{generate_text(95, 300)} {benchmark_text}"),
    ]
    data_dir = write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    write_table(tmp_path, "benchmark", [(1, benchmark_text)], ITEMS_SCHEMA)
    pieces = corpus_pipeline.run(spark, data_dir, output).collect()

    remaining_ids = {row[0] for row in rows}
    input_docs = read_table(spark, data_dir, "documents")
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{70, 71, 72}, {80}, {90, 91}, {95}]
    ):
        docs = read_table(spark, output, stage_name)
        remaining_ids -= removed_ids
        assert (
            set(collect_by_id(docs)) == remaining_ids
            and docs.dtypes == input_docs.dtypes
        )
    assert docs.count() == len(remaining_ids)
    assert tuple(collect_by_id(docs)[60]) == document(60, generate_text(60, 300))
    assert {piece.doc_id for piece in pieces} == remaining_ids and len(pieces) > len(
        remaining_ids
    )


@pytest.mark.parametrize(
    ("stage", "rows_out"), [*zip(corpus_pipeline.STAGES, [3, 3, 3, 5, 5])]
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, rows_out
):
    rows = [
        (None,) * 8,
        document(1, ""),
        *[document(2, generate_text(2))] * 2,
        document(3, generate_text(3)),
    ]
    # Deliberately corrupt the last text with an invalid UTF-8 byte.
    corrupted_text = F.expr("if(doc_id = 3, concat(string(x'ff'), text), text)")
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumn("text", corrupted_text)
    data_dir = write_table(
        tmp_path, "benchmark", [(None, None), (1, generate_text(9, 30))], ITEMS_SCHEMA
    )
    assert len(stage[1](spark, docs, data_dir).collect()) == rows_out


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    write_table(tmp_path, "benchmark", [], ITEMS_SCHEMA)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
