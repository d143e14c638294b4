"""Monitor denied access requests, especially attempts to read salary data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewledger.functions.calendar import utc_hour
from crewledger.operators.joins import flag_known_keys
from crewledger.plans.access.decisions import ALL_COLUMNS, evaluate_requests
from crewledger.plans.access.grants import SALARY_COLUMNS, SELECT, coverage
from crewledger.runtime import freeze
from crewledger.sources.database import Database, Draft
from crewledger.streaming.feeds import append_deduplicated, apply_batches
from crewledger.tables import CATALOG

SEEN_REQUESTS = "seen_requests"
HOURLY_COUNTS = "hourly_requests"

_HOUR_KEY = ["hour_start", "grantee"]
_DAY_BUCKET = "unix_seconds(hour_start) div 86400"
_COUNT_COLUMNS = ("requests", "denied", "salary_denied")


def count_denials(
    requests: DataFrame, output: str, db: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain request and denial counts per UTC hour and grantee in ``hourly_requests``.

    Requests are evaluated against the grants in ``db``, which are resolved once when the query
    starts. Each batch upserts only the hours it affects, however old they are.
    """
    grants = freeze(coverage(db))
    is_salary_column = F.col("column_name").isin(*SALARY_COLUMNS)
    salary_tables = (
        db.read(CATALOG).filter(is_salary_column).select("table_name").distinct()
    )
    hour = utc_hour(F.col("requested_at")).alias("hour_start")
    is_denied = ~F.col("allowed")
    reads_salary = (F.col("privilege_type") == SELECT) & (
        is_salary_column | ((F.col("column_name") == ALL_COLUMNS) & F.col("has_salary"))
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_requests = append_deduplicated(draft, SEEN_REQUESTS, batch_df, "request_id")
        counts = (
            flag_known_keys(
                evaluate_requests(new_requests, grants),
                salary_tables,
                "table_name",
                "has_salary",
            )
            .groupBy(hour, "grantee")
            .agg(
                F.count("*").alias("requests"),
                F.count_if(is_denied).alias("denied"),
                F.count_if(is_denied & reads_salary).alias("salary_denied"),
            )
        )
        if draft.has(HOURLY_COUNTS):
            existing_counts = draft.read(
                HOURLY_COUNTS, new_requests.select(hour, "grantee")
            )
            grouped = counts.unionByName(existing_counts).groupBy(*_HOUR_KEY)
            counts = grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        draft.upsert(HOURLY_COUNTS, counts, _HOUR_KEY, _DAY_BUCKET)

    return apply_batches(requests, output, process_batch, every)


def hourly_denials(db: Database) -> DataFrame:
    """Return the hourly counts per grantee from ``count_denials`` that include a denial."""
    return db.read(HOURLY_COUNTS).filter("denied > 0")
