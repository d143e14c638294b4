import random

from crewledger.llm.jobs import document_quality
from crewledger.llm.quality import QUALITY_METRICS, QualityRules, clean_documents
from tests.comparison import assert_same_table, run_duckdb
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    read_sql_file,
    table,
    add_conflicting_columns,
    write_table,
)

# Synthetic web page lines mapped to the rule they fail, or None if they pass.
EXPECTED_LINE_LABELS = {
    "Home | News | Local sport | Contact": "navigation",
    "Start » Shop » Garden tools": "navigation",
    "  Read more...": "navigation",
    "We use cookies to improve your visit.": "boilerplate",
    "© 2031 Example. All Rights Reserved.": "boilerplate",
    "best cheap offers in your town today": "punctuation",
    "WIN!! BIG!! NOW!!": "punctuation",
    "buy$$$ this### now%%%.": "punctuation",
    "She came home late, and nobody asked why.": None,
    "It cost $5, or 10% more than last year!": None,
    "He said: “That will do.”": None,
    "The first sentence ends. The second was cut": None,
    "今年の売上は去年より10%増えました。": None,
    " \t": None,
}


def assert_measures_match_sql(spark, data_dir):
    metrics = document_quality(spark, data_dir).select(
        "doc_id", *QUALITY_METRICS, "base_failed"
    )
    assert_same_table(metrics, run_duckdb(read_sql_file("text_measures"), data_dir))


def test_metrics_match_sql_on_sample_data(spark, sample_firm):
    assert_measures_match_sql(spark, sample_firm)


def test_metrics_match_sql_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(1)
    chars = [
        "a",
        "b",
        "é",
        "#",
        "😀",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(chars, k=rng.randrange(400))) for _ in range(200)]
    texts += [None, "", "\n\n", "a a a", "a a a a", "a b c\na b c"]
    texts += [generate_text(0, 60_000), "x y\n" * 20_000]
    data_dir = write_table(tmp_path, "documents", enumerate(texts), DOCUMENT_SCHEMA)
    assert_measures_match_sql(spark, data_dir)


def test_lines_are_flagged_by_expected_rule(spark):
    rows = collect_by_id(clean_documents(documents(spark, EXPECTED_LINE_LABELS)))
    for doc_id, (line, rule) in enumerate(EXPECTED_LINE_LABELS.items()):
        failed_rules = [
            name
            for name in set(EXPECTED_LINE_LABELS.values()) - {None}
            if rows[doc_id][f"n_{name}_lines"]
        ]
        assert failed_rules == ([rule] if rule else []), line
        assert rows[doc_id].clean_text == ("" if rule else line)


def test_removes_lines_then_filters_documents_by_removed_fraction(spark):
    body = generate_text(1, 200)
    menu = "\n".join(f"item{n} | other{n} | more{n}" for n in range(90))
    duplicate_line = body.split("\n")[0]
    texts = [
        body,
        f"Home\n{body}\n{duplicate_line}",
        f"{menu}\n{body}",
        generate_text(2, 49),
    ]
    rows = collect_by_id(clean_documents(documents(spark, texts)))
    assert [rows[doc_id].kept for doc_id in range(4)] == [True, True, False, False]
    assert [rows[doc_id].clean_text for doc_id in range(3)] == [body] * 3
    assert rows[0].lost_share == 0 and not rows[2].base_failed

    lenient_rules = QualityRules(
        max_lost_share=0.9, navigation_labels=(), boilerplate_phrases=()
    )
    assert collect_by_id(clean_documents(documents(spark, texts), lenient_rules))[
        2
    ].kept


def test_quality_filter_agrees_with_labels(spark, larger_firm):
    labels = spark.read.parquet(f"{larger_firm}/labels.parquet")
    labelled_docs = (
        document_quality(spark, larger_firm)
        .join(labels, "doc_id")
        .filter("n_words >= 50")
    )
    matches = [row.kept == bool(row.quality) for row in labelled_docs.collect()]
    assert sum(matches) >= 0.98 * len(matches)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = table(
        spark, [(None, None), (1, ""), (2, generate_text(3)), (2, generate_text(3))]
    )
    cleaned = clean_documents(
        add_conflicting_columns(docs, "words", "lines", "Kept")
    ).collect()
    actual = [(row.doc_id, row.kept) for row in cleaned]
    assert actual == [(None, False), (1, False), (2, True), (2, True)]
    assert {(row.words, row.lines) for row in cleaned} == {("extra", "extra")}
    assert clean_documents(documents(spark, [])).collect() == []


def test_cleaning_plan_has_no_shuffle_or_python_udfs(spark, sample_firm):
    plan = (
        document_quality(spark, sample_firm)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
