"""Landing delivered CSV files as all-text raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from envpanel.sources.lasting_tables import replace_table


def read_csv_text(spark: SparkSession, folder: str, multi_line: bool = False) -> DataFrame:
    """Headed CSV files under ``folder`` as nullable strings, cells exactly as written.

    Nothing is inferred, trimmed or cast; an empty cell (quoted or not) is
    NULL.  Every file's header is checked against the first one, so files
    with reordered columns fail instead of landing values in the wrong
    column.  ``multi_line`` allows quoted cells with line breaks at the cost
    of reading each file in one task.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def has_line_breaks_in_cells(spark: SparkSession, folder: str) -> bool:
    """Whether a quoted cell runs over more than one line: its first line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(folder).where(quotes % 2 == 1).isEmpty()


def land_csv(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, dict]:
    """Replace the table ``name`` by the CSV files of ``folder``.

    Returns the landed table and a report with its row count, its column types
    and its contents before. Files are split among tasks unless cells hold line
    breaks; then each file is read by one task.
    """
    df = read_csv_text(spark, folder, has_line_breaks_in_cells(spark, folder))
    obs = Observation(name)
    landed, before = replace_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), name)
    columns = [(f.name, f.dataType.simpleString()) for f in landed.schema]
    return landed, {"table": name, "rows": obs.get["rows"], "columns": columns, "before": before}


def write_csv_delivery(df: DataFrame, folder: str, files: int | None = None, by: str | None = None) -> None:
    """Write ``df`` as headed, fully quoted CSV files that keep every cell's text."""
    out = df
    if by is not None:
        out = out.repartition(F.col(by))
    elif files is not None:
        out = out.repartition(files)
    (out.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
