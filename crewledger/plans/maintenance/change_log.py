"""Change log action types and helpers for reading the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.cells import too_long
from crewledger.tables import JOB_TITLE

TRANSFER = "TRANSFER"
NEW_POSITION = "NEW_POSITION"
END_EMPLOYMENT = "END_EMPLOYMENT"
ADD_TITLE = "ADD_TITLE"
RENAME_TITLE = "RENAME_TITLE"
DROP_TITLE = "DROP_TITLE"


def select_changes(log_df: DataFrame, action: str, *columns: str) -> DataFrame:
    """Select ``change_id`` and the given columns for one action, dropping duplicate deliveries."""
    return (
        log_df.filter(F.col("action") == action)
        .select("change_id", *columns)
        .distinct()
    )


def is_valid_title(name: Column) -> Column:
    """Check that a name is non-null and fits the job title column. The result is never null."""
    return name.isNotNull() & ~too_long(name, JOB_TITLE.field("title_nm").width)
