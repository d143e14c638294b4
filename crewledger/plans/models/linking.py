"""Probabilistic record linkage for staging rows with a missing or malformed employee id.

Rows are matched on name, email, hire date and office. Combinations of these fields serve as
blocking keys for finding candidate employees. If a key matches several employees, as with a shared
mailbox, one represents the whole block: either a more specific key yields a unique match, or the
row is ambiguous. A row therefore has at most one candidate per blocking rule. Weights for each
agreement level are learned from rows with valid ids, where the true match is known.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.cleansing import any_null, normalize_for_matching
from crewledger.operators.joins import join_salted
from crewledger.plans.models.learning import estimate_probability
from crewledger.plans.staging.rules import with_lookup_ids
from crewledger.runtime import freeze
from crewledger.sources.database import Database
from crewledger.tables import EMPLOYEE, OFFICE, STAGING

_MATCH_FIELDS = ("name", "email", "hire_dt", "location_id")
# Hire date or office alone is too weak a signal, even if it matches only one employee.
_BLOCKING_RULES = [
    fields
    for size in range(1, len(_MATCH_FIELDS) + 1)
    for fields in combinations(_MATCH_FIELDS, size)
    if fields not in (("hire_dt",), ("location_id",))
]
_MAX_EDIT_DISTANCE = 2
_REGULARIZATION = 1.0


def link_rows_without_id(
    spark: SparkSession,
    folder: str,
    sound_id: str = "E[0-9A-Z]{7}",
    min_probability: float = 0.5,
) -> DataFrame:
    """Match staging rows with a missing or malformed id to existing employees.

    Returns every row whose id doesn't match the ``sound_id`` regex, unchanged, with a ``decision``:
    ``linked`` to ``matched_emp_id``, ``ambiguous`` between equally likely employees, or
    ``no_match``. ``match_probability`` is the probability of the best candidate, if any.
    """
    db = Database.open(spark, folder)
    known_id = F.when(F.col("emp_id").rlike(rf"\A(?:{sound_id})\z"), F.col("emp_id"))
    staging = with_lookup_ids(db.read(STAGING), db, OFFICE).select(
        *STAGING.columns,
        _match_fields_struct().alias("clues"),
        known_id.alias("known_id"),
    )
    pairs = freeze(
        _compare_candidates(staging.select("clues", "known_id"), db.read(EMPLOYEE))
    )

    has_valid_id = F.col("known_id").isNotNull()
    train_df = pairs.filter(has_valid_id).withColumn(
        "right", F.col("known_id") == F.col("candidate")
    )
    scored = estimate_probability(
        train_df, "right", pairs.filter(~has_valid_id), _MATCH_FIELDS, _REGULARIZATION
    )
    candidate = F.struct("probability", "singled_out", "candidate")
    ranking = F.sort_array(F.collect_list(candidate), asc=False)
    rankings = freeze(scored.groupBy("clues").agg(ranking.alias("ranking")))

    best, second_best = (F.get("ranking", index) for index in (0, 1))
    above_threshold = best["probability"] > min_probability
    is_linked = (
        above_threshold
        & best["singled_out"]
        & ~best["probability"].eqNullSafe(second_best["probability"])
    )
    decision = (
        F.when(is_linked, "linked")
        .when(above_threshold, "ambiguous")
        .otherwise("no_match")
    )
    return join_salted(staging.filter(~has_valid_id), rankings, ["clues"]).select(
        *STAGING.columns,
        F.when(is_linked, best["candidate"]).alias("matched_emp_id"),
        best["probability"].alias("match_probability"),
        decision.alias("decision"),
    )


def _match_fields_struct() -> Column:
    name = normalize_for_matching(F.col("emp_nm"))
    email = normalize_for_matching(F.col("email"))
    return F.struct(name.alias("name"), email.alias("email"), "hire_dt", "location_id")


def _compare_candidates(staging: DataFrame, employees: DataFrame) -> DataFrame:
    """Generate candidate pairs for each distinct row, with an agreement level per match field."""
    profiles = freeze(
        staging.distinct().withColumn("profile", F.monotonically_increasing_id())
    )
    reference = employees.select(
        F.col("emp_id").alias("candidate"), _match_fields_struct().alias("clues")
    )
    blocks = (
        _build_blocking_keys(reference, "candidate")
        .groupBy("key")
        .agg(
            F.min("candidate").alias("candidate"),
            (F.count("*") == 1).alias("singled_out"),
        )
    )
    # Spark underestimates both exploded sides, so force a sort-merge join to prevent a broadcast.
    key_matches = join_salted(
        _build_blocking_keys(profiles, "profile"),
        blocks.hint("merge"),
        ["key"],
        "inner",
    )
    candidates = freeze(
        key_matches.groupBy("profile", "candidate").agg(
            F.bool_or("singled_out").alias("singled_out")
        )
    )
    return (
        join_salted(
            candidates,
            reference.withColumnRenamed("clues", "stored"),
            ["candidate"],
            "inner",
        )
        .join(profiles, "profile")
        .select(
            "clues",
            "known_id",
            "candidate",
            "singled_out",
            *map(_agreement_level, _MATCH_FIELDS),
        )
    )


def _build_blocking_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Return one hashed ``key`` per record and blocking rule, skipping rules with a null field."""
    keys = (
        F.when(~any_null(fields), F.xxhash64(F.lit(rule_index), *fields))
        for rule_index, fields in enumerate(_BLOCKING_RULES)
    )
    blocking_key = F.explode(F.array(*keys)).alias("key")
    return df.select(id_col, "clues.*").select(id_col, blocking_key).dropna()


def _agreement_level(clue: str) -> Column:
    staged = F.col("clues")[clue]
    stored = F.col("stored")[clue]
    level = F.when(staged.isNull() | stored.isNull(), "unknown").when(
        staged == stored, "equal"
    )
    if clue in ("name", "email"):
        level = level.when(
            F.levenshtein(staged, stored, _MAX_EDIT_DISTANCE) >= 0, "typo"
        )
    return level.otherwise("different").alias(clue)
