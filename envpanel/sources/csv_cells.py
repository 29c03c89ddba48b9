"""CSV files of any shape as one table of cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpanel.sources.feed_files import decode_payload, split_cells

# A lone carriage return is part of a cell; with a line feed it ends the record.
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
# Only a quote at the start of a cell opens a quoted one; one that nothing closes is dropped.
_CELL = rf'(?:"[^"]*+(?:""[^"]*+)*+")?+{_PLAIN}'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def csv_records(text: Column) -> Column:
    """The records of comma-separated text as they are written, empty lines left out."""
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda record: record != "")


def file_cells(files: DataFrame, key: str, content: str = "content", fallback: str = "ISO-8859-1") -> DataFrame:
    """One row for each cell behind the header of each CSV file.

    ``row_no`` counts the records after the header and ``column_no`` the cells
    of a record, both from 1. ``column_name`` is the header's cell there, NULL
    if it has none; ``value`` is the cell's text, NULL if empty. Files that are
    not UTF-8 and have no byte-order mark are read in the charset ``fallback``.
    """
    records = files.select(F.col(key), csv_records(decode_payload(F.col(content), fallback)).alias("records"))
    # The header is read before the records are told apart, or each of them would carry all others along.
    records = records.select(key, "records", split_cells(F.get("records", F.lit(0))).alias("names"))
    data = F.slice("records", 2, F.greatest(F.size("records"), F.lit(1)))
    rows = records.select(key, "names", F.posexplode(data).alias("row", "record"))
    cells = rows.select(key, "names", "row", F.posexplode(split_cells(F.col("record"))).alias("place", "cell"))
    return cells.select(
        key,
        (F.col("row") + 1).cast("long").alias("row_no"),
        (F.col("place") + 1).alias("column_no"),
        F.nullif(F.get("names", F.col("place")), F.lit("")).alias("column_name"),
        F.nullif("cell", F.lit("")).alias("value"),
    )
