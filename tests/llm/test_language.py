import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewledger.llm.jobs import document_languages
from crewledger.llm.kneser_ney import Ngrams, count_ngrams, estimate_models
from crewledger.llm.language import (
    LanguageIdentifier,
    identify_languages,
    train_identifier,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    write_table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = ("aa", "bb", "cc")
TRAINING_ROWS = [
    (n, generate_text(n, lang=LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(240)
]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    edge_case_rows = [(None, None, "aa"), (None, "kaka", None), (None, "123", "digits")]
    return train_identifier(
        add_conflicting_columns(
            table(spark, TRAINING_ROWS + edge_case_rows, LABELLED_SCHEMA), "label"
        )
    )


def compute_reference_cross_entropy(
    training_texts: list[str], text: str, order: int
) -> float:
    def extract_ngrams(text):
        padded = (
            " " * (order - 1) + " ".join(re.findall(r"[^\W\d]+", text.lower())) + " "
        )
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {
        order: Counter(ngram for doc in training_texts for ngram in extract_ngrams(doc))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def compute_probability(ngram):
        if not ngram:
            return 2**-16
        level_counts = counts[len(ngram)]
        n1, n2 = (
            list(level_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            count for other, count in level_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        backoff = discount * len(successor_counts) * compute_probability(ngram[1:])
        return (max(level_counts[ngram] - discount, 0) + backoff) / sum(
            successor_counts
        )

    return -sum(
        math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)
    ) / len(extract_ngrams(text))


def test_models_match_reference_kneser_ney(spark):
    training_texts = [generate_text(seed, 40, "bb") for seed in range(5)]
    counts = count_ngrams(
        documents(spark, training_texts).withColumn("label", F.lit("x")), 3
    )
    model = estimate_models(counts, 3, 10**9)["x"]
    texts = [
        generate_text(9, 30, "bb"),
        "  ÖZU, 12 berg!",
        "x",
        generate_text(9, 10, "unseen"),
    ]
    ngrams = Ngrams(texts, 3)
    entropies = ngrams.means(-np.log2(model.probabilities(ngrams.distinct)))
    assert entropies == pytest.approx(
        [compute_reference_cross_entropy(training_texts, text, 3) for text in texts]
    )

    pruned = estimate_models(counts, 3, 150)["x"]
    assert 0 < sum(len(level.grams) for level in pruned.levels.values()) <= 150
    sc_trigrams = np.array(
        [[ord("s"), ord("c"), code_point] for code_point in range(2**16)], np.uint32
    )
    assert pruned.probabilities(sc_trigrams).sum() == pytest.approx(1)


def test_prunes_only_ngrams_over_limit(spark):
    docs = documents(spark, [generate_text(0, 200, "bb")]).withColumn(
        "label", F.lit("x")
    )
    counts = spark.createDataFrame(count_ngrams(docs, 3).toArrow())

    def get_level_sizes(max_ngrams):
        levels = estimate_models(counts, 3, max_ngrams)["x"].levels
        return [len(levels[length].grams) for length in (1, 2, 3)]

    unpruned_sizes = get_level_sizes(10**9)
    assert get_level_sizes(sum(unpruned_sizes)) == unpruned_sizes
    assert get_level_sizes(sum(unpruned_sizes) - 5) == [
        *unpruned_sizes[:2],
        unpruned_sizes[2] - 5,
    ]


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    langs = [*LANGUAGES, "unseen"] * 20
    texts = [generate_text(1000 + n, 15, lang) for n, lang in enumerate(langs)]
    for doc_id, row in collect_by_id(
        identify_languages(documents(spark, texts), identifier)
    ).items():
        if langs[doc_id] == "unseen":
            assert row.rejected and row.score < 0.01 and row.lang_pred in LANGUAGES
        else:
            assert (
                not row.rejected and row.score > 0.9 and row.lang_pred == langs[doc_id]
            )


def test_prediction_uses_full_text_and_is_independent_of_batch(identifier):
    long_text = generate_text(0, 2000, "aa") + " " + generate_text(0, 150_000, "cc")
    batch_result = identifier.judge(["zuberg", long_text, " karo"])
    assert batch_result["lang_pred"].to_pylist() == ["bb", "cc", "aa"]
    unbatched_entropy = identifier.judge([" karo"])["cross_entropy"][0].as_py()
    assert batch_result["cross_entropy"][2].as_py() == pytest.approx(unbatched_entropy)


def test_handles_edge_case_rows(spark, identifier):
    rows = [(None, None), (1, ""), (2, "12 ́ …\0"), (3, "ka\0ro"), (3, "ka\0ro")]
    docs = add_conflicting_columns(table(spark, rows), "score", "verdict")
    predictions = identify_languages(docs, identifier).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in predictions[:3]] == [
        ("und", 0, True)
    ] * 3
    assert [row.lang_pred for row in predictions[3:]] == ["aa", "aa"] and predictions[
        0
    ].verdict == "extra"
    assert identify_languages(documents(spark, []), identifier).collect() == []


def test_breaks_ties_by_language_name(identifier):
    tied_identifier = LanguageIdentifier(
        4, dict.fromkeys(["z", "y"], identifier.models["aa"])
    )
    prediction = tied_identifier.judge([generate_text(0)])
    assert (
        prediction["lang_pred"].to_pylist() == ["y"]
        and prediction["score"][0].as_py() < 0.5
    )


def test_untrained_identifier_returns_undetermined_without_rejecting(spark):
    untrained = train_identifier(table(spark, [], LABELLED_SCHEMA))
    row = identify_languages(documents(spark, ["karo"]), untrained).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, False)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = table(spark, TRAINING_ROWS, LABELLED_SCHEMA).withColumn(
        "lang", F.when(fold == 0, "secret").otherwise(F.col("lang"))
    )
    data_dir = write_table(tmp_path, "documents", docs.collect(), LABELLED_SCHEMA)
    predictions = collect_by_id(document_languages(spark, data_dir))
    assert all(
        predictions[doc_id].lang_pred == lang for doc_id, _, lang in TRAINING_ROWS
    )


def test_held_out_accuracy_on_sample_data(spark, larger_firm):
    docs = spark.read.parquet(f"{larger_firm}/documents.parquet")
    rows = (
        document_languages(spark, larger_firm)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows)
    assert sum(row.rejected for row in rows) <= 0.03 * len(rows)
