"""Job history aggregated to one row per employee, the basis for most reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.functions.arithmetic import or_zero
from crewledger.operators.periods import is_open
from crewledger.sources.database import Database
from crewledger.tables import EMPLOYEE, HISTORY


def summarize_employee_service(db: Database) -> DataFrame:
    """Return every employee with a summary of their periods; Spark prunes unused columns.

    ``periods``, ``open_periods`` and ``open_salary`` default to 0. ``left_on`` is the latest end
    date if all periods are closed. ``latest_open_id`` is the most recently started open period.
    History is aggregated before the join, so a skewed ``emp_id`` contributes only one row.
    """
    latest_open = F.max(F.when(is_open(), F.struct("start_dt", "history_id")))
    summary = (
        db.read(HISTORY)
        .groupBy("emp_id")
        .agg(
            F.count("*").alias("periods"),
            F.count_if(is_open()).alias("open_periods"),
            F.sum(F.when(is_open(), F.col("salary"))).alias("open_salary"),
            F.when(~F.bool_or(is_open()), F.max("end_dt")).alias("left_on"),
            latest_open["history_id"].alias("latest_open_id"),
        )
    )
    zero_filled = {
        name: or_zero(name) for name in ("periods", "open_periods", "open_salary")
    }
    return db.read(EMPLOYEE).join(summary, "emp_id", "left").withColumns(zero_filled)
