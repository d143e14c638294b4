"""Read and write delimited spreadsheet exports with RFC 4180 quoting.

Commas, quotes, backslashes, line breaks and surrounding whitespace survive a round trip. An empty
field is read as null. Null is written as an empty field and an empty string as ``""``, so that a
reader using ``keep_empty_text`` can distinguish them.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

MALFORMED_LINE = "malformed_line"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINES_PER_FILE = 500_000


def read_delimited(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    headers: Mapping[str, str],
    separator: str = ",",
    line_breaks_in_cells: bool = True,
    crlf: bool = False,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read all fields as strings, using ``spark.read`` or ``spark.readStream``.

    ``headers`` maps each column name to its header, in file order. A header mismatch, ignoring
    case, fails the job. A record with too few or too many fields keeps its raw text in the extra
    ``malformed_line`` column. Multiline files aren't splittable, so disable
    ``line_breaks_in_cells`` to read one very large file in parallel.

    Line endings are detected per file and normalized to LF, including inside fields. Set ``crlf``
    if all records end with CRLF to preserve both LF and CRLF inside fields. With
    ``keep_empty_text``, a quoted empty field is read as an empty string instead of null.
    """
    options = _CSV_OPTIONS | {
        "sep": separator,
        "multiLine": line_breaks_in_cells,
        "enforceSchema": False,
        "columnPruning": False,
        "columnNameOfCorruptRecord": MALFORMED_LINE,
        "recursiveFileLookup": True,
    }
    if keep_empty_text:
        options["nullValue"] = uuid.uuid4().hex
    expected_headers = list(headers.values())
    last_column = list(headers)[-1]
    # The parser normalizes its line separator even inside quotes, so split on LF and strip CR here.
    if strip_cr := crlf and line_breaks_in_cells:
        options["lineSep"] = "\n"
        expected_headers[-1] += "" if _has_quoted_header(path) else "\r"
    schema = ", ".join(
        f"`{header}` string" for header in [*expected_headers, MALFORMED_LINE]
    )
    df = (
        reader.schema(schema)
        .options(**options)
        .csv(path)
        .toDF(*headers, MALFORMED_LINE)
    )
    if strip_cr:
        stripped = F.regexp_replace(F.nullif(last_column, F.lit("\r")), r"\r\z", "")
        df = df.withColumn(last_column, stripped)
    return df


def write_delimited(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str],
    separator: str = ",",
    lines_per_file: int = _LINES_PER_FILE,
) -> None:
    """Write columns under their headers to a new directory, in files small enough for one task."""
    renamed = df.select([F.col(name).alias(header) for name, header in headers.items()])
    renamed.write.options(
        **_CSV_OPTIONS, sep=separator, maxRecordsPerFile=lines_per_file
    ).csv(path)


def _has_quoted_header(path: str) -> bool:
    """Check whether the header ends with a quote, in which case the parser drops the CR itself."""
    header_row = SparkSession.active().read.text(path, recursiveFileLookup=True).first()
    return header_row is not None and header_row.value.endswith('"')
