"""License detection by normalizing text, hashing it and looking up the digest in a catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.constants import typed_literal
from crewledger.llm.columns import (
    bind,
    document_key,
    sanitize_text,
    with_columns_evaluated_once,
)
from crewledger.llm.known_licenses import EQUIVALENT_SPELLINGS, list_license_variants
from crewledger.operators.joins import join_salted
from crewledger.runtime import freeze

# Patterns for lowercased lines. A copyright line must have a symbol or a year, to distinguish it
# from a sentence wrapped before the word "copyright". A trailing "all rights reserved" is kept.
_COPYRIGHT_PATTERN = (
    r"^[^\p{L}\p{N}©(]*+(?:copyright:?\s*+(?:\(c\)|©|\d{4}|[<\[]y)|©|\(c\)\s*+\d{4})"
    r".{0,200}?(?=all rights reserved|$)"
)
_LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*+(?:\d{1,2}[.)]|[a-z]\))\s"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

# These are matched against canonicalized text.
_RIGHTS_RESERVED_PHRASE = "all rights reserved"
_NOTICE_PATTERN = (
    r"^(?:this \w+ is )?(?:licensed|released|distributed|published|available) under "
    r"(?:the terms of )?(?:the |an? )?(.{1,100}?)(?: international)?(?: license)?$"
)


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in license catalog, with columns ``license_id`` and ``text``."""
    entries = [
        {"license_id": name, "text": text} for name, text in list_license_variants()
    ]
    entries_literal = typed_literal(
        entries, "array<struct<license_id: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries_literal))


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a folder of files named ``<license_id>.txt``."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license_id"), F.col("value").alias("text"))


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect documents that match a known license in full or contain a known license notice.

    Canonicalization ignores case, punctuation, line wrapping, list markers, copyright lines and
    spelling variants. SHA-256 digests of the full text, each paragraph and each line are joined to
    the ``catalog`` digests. A multi-paragraph license matches a longer text that contains all of
    its paragraphs, unless they are a subset of a longer match (e.g. BSD-2-Clause within
    BSD-3-Clause). A single changed word prevents a match. Only digests are shuffled.

    Returns ``doc_id``, the canonical ``digest``, ``text_license`` (the license matching the full
    text, or null) and ``licenses`` (all matches, sorted). If several catalog entries have the same
    canonical text, the smallest ID is used.

    Null text is treated as empty, and text without words matches nothing. Duplicate rows produce
    one row, and a null ``doc_id`` is treated as a regular ID. Long texts are not truncated, empty
    input returns no rows, and other columns are ignored.
    """
    catalog = builtin_catalog(docs.sparkSession) if catalog is None else catalog
    digest_lookup = freeze(_build_digest_lookup(catalog))

    lines = F.col("lines")
    texts = docs.select(document_key().alias("key"), "text")
    segments = with_columns_evaluated_once(
        texts, lines=_canonicalize_lines("text")
    ).select(
        "key",
        F.posexplode(
            F.concat(F.array(_join_canonical_lines(lines)), _extract_segments(lines))
        ),
    )
    digests = segments.select(
        "key",
        (F.col("pos") == 0).alias("entire"),
        _hash_canonical_text(F.col("col")).alias("digest"),
    )
    is_full_text = F.col("entire")
    license_id = F.col("license_id")
    paragraph_match = F.when(F.isnotnull("part_of"), F.struct("digest", "part_of"))
    licenses = F.sort_array(
        F.array_union("whole", _find_complete_variants(F.col("paragraphs")))
    )
    return (
        join_salted(digests, digest_lookup, ["digest"])
        .filter(is_full_text | license_id.isNotNull() | F.isnotnull("part_of"))
        .groupBy("key")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.max(F.when(is_full_text, license_id)).alias("text_license"),
            F.collect_set(license_id).alias("whole"),
            F.collect_set(paragraph_match).alias("paragraphs"),
        )
        .select("key.doc_id", "digest", "text_license", licenses.alias("licenses"))
    )


def _build_digest_lookup(catalog: DataFrame) -> DataFrame:
    """Map each ``digest`` to its full-text ``license_id`` and the variants it is ``part_of``."""
    lines, digests = F.col("lines"), F.col("digests")
    paragraphs = F.array_remove(
        F.transform(_split_paragraphs(lines), _unwrap_paragraph), ""
    )
    unique_digests = F.array_distinct(
        F.transform(
            F.array_remove(paragraphs, _RIGHTS_RESERVED_PHRASE), _hash_canonical_text
        )
    )
    variants = with_columns_evaluated_once(
        with_columns_evaluated_once(
            catalog.select("license_id", "text"), lines=_canonicalize_lines("text")
        ),
        wording=_join_canonical_lines(lines),
        digests=F.sort_array(unique_digests),
    )
    min_license_id = F.min("license_id").alias("license_id")
    non_empty = variants.filter(F.col("wording") != "")
    full_text_lookup = non_empty.groupBy(
        _hash_canonical_text(F.col("wording")).alias("digest")
    ).agg(min_license_id)
    variant = F.struct(
        "license_id", F.xxhash64(digests).alias("id"), F.size(digests).alias("size")
    )
    paragraph_lookup = (
        variants.filter(F.size(digests) > 1)
        .groupBy(digests)
        .agg(min_license_id)
        .select(variant.alias("wording"), F.explode(digests).alias("digest"))
        .groupBy("digest")
        .agg(F.collect_list("wording").alias("part_of"))
    )
    return full_text_lookup.join(paragraph_lookup, "digest", "full")


def _find_complete_variants(paragraphs: Column) -> Column:
    """Return the license IDs of fully matched variants, excluding subsets of a longer match."""

    def get_matches(variant: Column) -> Column:
        return F.filter(paragraphs, lambda p: F.array_contains(p.part_of, variant))

    def is_proper_subset(variant: Column, other: Column) -> Column:
        is_subset = F.forall(
            get_matches(variant), lambda p: F.array_contains(p.part_of, other)
        )
        return (other["size"] > variant["size"]) & is_subset

    def drop_subsets(variants: Column) -> Column:
        return F.filter(
            variants,
            lambda v: ~F.exists(variants, lambda other: is_proper_subset(v, other)),
        )

    candidates = F.array_distinct(F.flatten(paragraphs.part_of))
    complete_variants = F.filter(
        candidates, lambda v: F.size(get_matches(v)) == v["size"]
    )
    return bind(complete_variants, drop_subsets).license_id


def _canonicalize_lines(text: str) -> Column:
    """Normalize each line to space-separated words in their canonical spelling."""
    spelling_map = typed_literal(EQUIVALENT_SPELLINGS, "map<string, string>")

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_SPELLINGS), spelling_map[word]).otherwise(
            word
        )

    def canonicalize_line(line: Column) -> Column:
        stripped = F.regexp_replace(
            F.regexp_replace(line, _COPYRIGHT_PATTERN, ""), _LIST_MARKER_PATTERN, ""
        )
        return F.trim(
            F.array_join(
                F.transform(
                    F.split(stripped, _WORD_SEPARATOR_PATTERN), normalize_spelling
                ),
                " ",
            )
        )

    normalized = F.replace(F.lower(sanitize_text(text)), F.lit("&"), F.lit(" and "))
    return F.transform(F.split(normalized, "\n"), canonicalize_line)


def _join_canonical_lines(lines: Column) -> Column:
    """Join lines, dropping "all rights reserved" as copyright text unless it is the only text."""
    content_lines = F.array_remove(F.array_remove(lines, ""), _RIGHTS_RESERVED_PHRASE)
    fallback = F.when(
        F.array_contains(lines, _RIGHTS_RESERVED_PHRASE), _RIGHTS_RESERVED_PHRASE
    ).otherwise("")
    return F.when(
        F.size(content_lines) > 0, F.array_join(content_lines, " ")
    ).otherwise(fallback)


def _extract_segments(lines: Column) -> Column:
    """Return non-empty lines, plus multiline paragraphs if the text has several paragraphs."""

    def unwrap_multiline(paragraphs: Column) -> Column:
        multiline = F.filter(
            paragraphs, lambda p: (F.size(paragraphs) > 1) & p.contains("\n")
        )
        return F.transform(multiline, _unwrap_paragraph)

    return F.concat(
        F.array_remove(lines, ""), bind(_split_paragraphs(lines), unwrap_multiline)
    )


def _split_paragraphs(lines: Column) -> Column:
    return F.split(F.array_join(lines, "\n"), "\n\n")


def _unwrap_paragraph(paragraph: Column) -> Column:
    return F.trim(F.replace(paragraph, F.lit("\n"), F.lit(" ")))


def _hash_canonical_text(wording: Column) -> Column:
    """Hash canonical text after normalizing "licensed under" notices to a single form."""
    return F.sha2(F.regexp_replace(wording, _NOTICE_PATTERN, "licensed under $1"), 256)
