"""Literals for complex Spark types."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single typed literal; ``lit`` would create one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
