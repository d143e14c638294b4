"""Benchmark decontamination tests. All benchmark questions are synthetic."""

import re

import pytest

from crewledger.llm import decontamination
from crewledger.llm.decontamination import (
    MatchConfig,
    decontaminate,
    flag_contamination,
)
from crewledger.llm.jobs import benchmark_leaks
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"

format_question = (
    "{a} buys {n} {unit} of flour at the market and gives {m} {unit} to {b}. Later that evening "
    "{c} bakes bread with the rest. How many {unit} did {d} receive from the generous baker?"
).format
ORIGINAL_QUESTION = format_question(
    a="Alice", b="Bob", c="Alice", d="Bob", n=12, m=5, unit="kg"
)
SHORT_QUESTION = "Name the longest river on earth."
ARITHMETIC_TEXT = "12 + 7 = 19, 20 + 3 = 23, 5 + 5 = 10"


def benchmark(spark):
    return table(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (2, SHORT_QUESTION),
            (3, "Yes."),
            (4, None),
            (5, ARITHMETIC_TEXT),
        ],
        ITEMS_SCHEMA,
    )


def embed_in_prose(passages):
    return [
        f"{generate_text(n)} {passage} {generate_text(n + 100)}"
        for n, passage in enumerate(passages)
    ]


def test_flags_copied_and_reparameterized_questions(spark):
    expected = {
        ORIGINAL_QUESTION: (1, 0),
        f"Exercise {ORIGINAL_QUESTION}": (1, 0),
        f"Quiz {SHORT_QUESTION}": (2, 0),
        ORIGINAL_QUESTION.upper(): (1, 0),
        ORIGINAL_QUESTION.lower().replace(" ", "\n  ").replace(".", ";"): (1, 0),
        format_question(
            a="Zoë", b="Li Wei", c="Zoë", d="Li Wei", n="3.5", m="two", unit="pounds"
        ): (1, 5),
        ORIGINAL_QUESTION.replace("Later that", "Later, believe it or not, that"): (
            1,
            0,
        ),
        ORIGINAL_QUESTION[:95]: (1, 0),
        SHORT_QUESTION: (2, 0),
        ARITHMETIC_TEXT: (5, 0),
    }
    texts = embed_in_prose(expected)
    rows = collect_by_id(flag_contamination(documents(spark, texts), benchmark(spark)))
    actual = [
        (rows[doc_id].item_id, rows[doc_id].changed_slots)
        for doc_id in range(len(texts))
    ]
    assert actual == list(expected.values())
    assert texts[0][rows[0].start : rows[0].end] == ORIGINAL_QUESTION.removesuffix("?")
    assert rows[0].coverage == rows[3].coverage == 1


def test_ignores_inconsistent_slots_and_small_overlaps(spark):
    passages = [
        format_question(a="Zoë", b="Max", c="Ivy", d="Sam", n=9, m=4, unit="cups"),
        format_question(a="Max", b="Max", c="Max", d="Max", n=9, m=4, unit="cups"),
        "of flour at the market and gives 5 kg",
        "Yes.",
        "11 + 7 = 18, 21 + 3 = 24, 6 + 5 = 11",
    ]
    rows = flag_contamination(
        documents(spark, embed_in_prose(passages)), benchmark(spark)
    ).collect()
    assert [(row.contaminated, row.n_items, row.item_id) for row in rows] == [
        (False, 0, None)
    ] * 5


def test_flags_items_in_languages_without_spaces(spark):
    format_chinese = "小明在市场买了{}个苹果，送给朋友{}个，他还剩下多少个苹果".format
    items = [
        format_chinese(12, 5),
        "世界でいちばん長い川の名前は何ですか",
        "แม่น้ำที่ยาวที่สุดในโลกชื่ออะไร",
    ]
    texts = [
        f"前文{passage}后文"
        for passage in (*items, format_chinese(30, 7), "市场里没有苹果")
    ]
    rows = collect_by_id(
        flag_contamination(
            documents(spark, texts), table(spark, enumerate(items), ITEMS_SCHEMA)
        )
    )
    actual = [(rows[doc_id].item_id, rows[doc_id].changed_slots) for doc_id in range(5)]
    assert actual == [(0, 0), (1, 0), (2, 0), (0, 2), (None, None)]
    assert [
        texts[doc_id][rows[doc_id].start : rows[doc_id].end] for doc_id in range(3)
    ] == items


def test_warns_about_items_below_min_length(spark):
    with pytest.warns(UserWarning, match="^2 benchmark items have fewer than 5 tokens"):
        decontamination.find_contamination(documents(spark, ["Yes."]), benchmark(spark))


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, ["Name the longest", "river on earth."]).coalesce(1)
    assert decontaminate(docs_df, benchmark(spark)).count() == 2


def test_handles_skewed_item_and_match_at_end_of_long_document(spark, small_groups):
    texts = [
        *embed_in_prose([ORIGINAL_QUESTION] * 40),
        f"{generate_text(0, 150_000)} {ORIGINAL_QUESTION}",
        generate_text(1),
    ]
    clean_df = decontaminate(documents(spark, texts), benchmark(spark))
    assert [row.doc_id for row in clean_df.collect()] == [41]


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    common_prefix = "which of the following statements is most likely true about"
    preamble = (
        "read this passage with great care and then choose the one best answer below it"
    )
    texts = [
        f"{common_prefix} topic{n} and its kin {generate_text(n + 500, 20)}"
        for n in range(100)
    ]
    texts += [f"{preamble} {generate_text(n + 700, 20)}" for n in range(20)]
    items_df = table(spark, enumerate(texts), ITEMS_SCHEMA)
    # The second passage reaches the minimum match length only if the common prefix is counted.
    passages = [
        texts[3],
        f"{common_prefix} topic7 and its kin",
        preamble,
        *[common_prefix] * 50,
    ]
    docs_df = documents(spark, embed_in_prose(passages))

    original_hits, hit_dfs = decontamination._hits, []

    def spy_hits(*args):
        hit_dfs.append(original_hits(*args))
        return hit_dfs[-1]

    monkeypatch.setattr(decontamination, "_hits", spy_hits)
    rows = collect_by_id(flag_contamination(docs_df, items_df))
    assert rows == collect_by_id(
        flag_contamination(docs_df, items_df, MatchConfig(stock_uses=len(texts)))
    )
    assert [
        (rows[doc_id].item_id, rows[doc_id].matched_words) for doc_id in (0, 1)
    ] == [(3, 34), (7, 14)]
    assert [rows[doc_id].n_items for doc_id in sorted(rows)] == [1, 1, 20, *[0] * 50]
    assert 20 * hit_dfs[0].count() < hit_dfs[1].count()


def test_handles_edge_case_rows(spark):
    rows = [
        (None, ORIGINAL_QUESTION),
        (None, "clean"),
        (1, None),
        (2, ""),
        *[(3, ORIGINAL_QUESTION)] * 2,
        (3, "x"),
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "item_id", "hash")
    items_df = table(
        spark,
        [
            (9, ORIGINAL_QUESTION),
            (8, ORIGINAL_QUESTION),
            (8, ORIGINAL_QUESTION),
            (None, ""),
        ],
        ITEMS_SCHEMA,
    )
    flagged_rows = flag_contamination(
        docs_df, add_conflicting_columns(items_df, "doc_id")
    ).collect()
    assert len(flagged_rows) == len(rows)
    for row in flagged_rows:
        assert (row.item_id, row.n_items) == (
            (8, 2) if row.text == ORIGINAL_QUESTION else (None, 0)
        )
    clean_df = decontaminate(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == 4


def test_handles_empty_input(spark):
    assert (
        decontaminate(
            documents(spark, [ORIGINAL_QUESTION]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert flag_contamination(documents(spark, []), benchmark(spark)).collect() == []


def test_matches_brute_force_search_on_sample_data(spark, larger_firm):
    def read_normalized_texts(table_name):
        rows = spark.read.parquet(f"{larger_firm}/{table_name}.parquet").collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    contaminated_df = benchmark_leaks(spark, larger_firm).filter("contaminated")
    assert expected_ids and set(collect_by_id(contaminated_df)) == expected_ids
