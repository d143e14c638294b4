"""Evaluate logged access requests. Anything not covered by a direct grant is denied.

A request for ``*`` requires access to every column. Views require no grants on their base tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.joins import join_salted
from crewledger.operators.running import max_before, sum_before, with_running_aggregates
from crewledger.plans.access.grants import (
    GRANT,
    REVOKE,
    SCOPE_KEY,
    coverage,
    is_grant_active,
    expand_to_catalog_columns,
    count_table_columns,
)
from crewledger.runtime import freeze, materialize_for_broadcast
from crewledger.sources.database import Database
from crewledger.tables import CATALOG, GRANT_LOG, REQUESTS

ALL_COLUMNS = "*"

_REQUEST_KEY = ["grantee", "table_name", "column_name", "privilege_type"]


def evaluate_requests(requests_df: DataFrame, coverage_df: DataFrame) -> DataFrame:
    """Add a non-null ``allowed`` flag to requests; ``coverage_df`` is the output of ``coverage``."""
    requested_column = F.col("column_name")
    granted_columns = F.col("open_columns")
    is_allowed = F.when(
        requested_column == ALL_COLUMNS,
        F.array_size(granted_columns) == F.col("total_columns"),
    ).otherwise(F.array_contains(granted_columns, requested_column))
    return join_salted(requests_df, coverage_df, SCOPE_KEY).select(
        *requests_df.columns, is_allowed.eqNullSafe(True).alias("allowed")
    )


def access_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each distinct logged request as allowed or denied under the currently active grants."""
    db = Database.open(spark, folder)
    requests_df = db.read(REQUESTS).select("request_id", *_REQUEST_KEY)
    return evaluate_requests(
        requests_df, materialize_for_broadcast(coverage(db))
    ).distinct()


def access_decisions_at_request_time(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each request against both the grants at request time and the current grants.

    Requests are never joined to log entries. Instead they are sorted into one timeline with column
    access transitions, and a running sum counts how many of the requested columns were accessible.
    """
    db = Database.open(spark, folder)
    requests_df = db.read(REQUESTS).select(
        "request_id", *_REQUEST_KEY, F.col("requested_at").alias("at")
    )
    decisions_df = evaluate_requests(
        requests_df, materialize_for_broadcast(coverage(db))
    ).distinct()

    column = F.col("catalog_column")
    column_keys = F.array_compact(
        F.array(F.nullif(column, F.lit(ALL_COLUMNS)), F.lit(ALL_COLUMNS))
    )
    transitions_df = _get_access_transitions(db).select(
        *SCOPE_KEY, F.explode(column_keys).alias("column_name"), "at", "step"
    )
    events_df = freeze(
        decisions_df.unionByName(transitions_df, allowMissingColumns=True)
    )
    # Transitions have a null request_id, so they sort before requests with the same timestamp.
    order_by = [F.unix_micros("at"), F.col("request_id")]
    replayed_df = with_running_aggregates(
        events_df, _REQUEST_KEY, order_by, {"open": sum_before(F.col("step"))}
    )

    required_count = F.when(
        F.col("column_name") == ALL_COLUMNS, F.col("total_columns")
    ).otherwise(1)
    return (
        replayed_df.filter(F.col("request_id").isNotNull())
        .join(count_table_columns(db.read(CATALOG)), "table_name", "left")
        .select(
            "request_id",
            "grantee",
            F.col("open").eqNullSafe(required_count).alias("allowed_then"),
            F.col("allowed").alias("allowed_now"),
        )
    )


def _get_access_transitions(db: Database) -> DataFrame:
    """Return the times (``at``) when a scope gained (``step`` 1) or lost (-1) access to a column.

    An entry takes effect when it is logged, but ``seq`` determines precedence, and the two orders
    may differ. A column's state is therefore the running maximum ``seq`` of each entry type.
    """
    entries_df = expand_to_catalog_columns(db.read(GRANT_LOG), db.read(CATALOG))
    is_grant = F.col("action") == GRANT
    is_revoke = F.col("action") == REVOKE
    is_table_level = F.col("column_name").isNull()
    seq_by_kind = {
        "table_grant": F.when(is_grant & is_table_level, F.col("seq")),
        "table_revoke": F.when(is_revoke & is_table_level, F.col("seq")),
        "any_grant": F.when(is_grant, F.col("seq")),
        "any_revoke": F.when(is_revoke, F.col("seq")),
    }

    def has_access(state: dict[str, Column]) -> Column:
        has_table_grant = is_grant_active(state["table_grant"], state["table_revoke"])
        return (
            has_table_grant | is_grant_active(state["any_grant"], state["any_revoke"])
        ).cast("int")

    state_before = {kind: F.col(kind) for kind in seq_by_kind}
    state_after = {kind: F.greatest(kind, seq) for kind, seq in seq_by_kind.items()}
    return (
        with_running_aggregates(
            entries_df,
            [*SCOPE_KEY, "catalog_column"],
            [F.unix_micros("logged_at"), F.col("seq")],
            {kind: max_before(seq) for kind, seq in seq_by_kind.items()},
        )
        .groupBy(*SCOPE_KEY, "catalog_column", F.col("logged_at").alias("at"))
        .agg(F.sum(has_access(state_after) - has_access(state_before)).alias("step"))
        .filter("step <> 0")
    )
