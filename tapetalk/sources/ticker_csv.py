"""Read the ticker dictionary from a CSV file exported by a spreadsheet."""

from pyspark.sql import DataFrame, SparkSession

# Spark reads both an empty field and "" as null unless nullValue is set to a string absent from the data.
NULL_SENTINEL = chr(0xFFFF)


def read_ticker_csv(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read ``line_no, name, ticker`` from a single UTF-8 file with the header ``name,ticker``.

    A byte order mark is skipped and quoted values may span lines. Line endings are auto-detected unless
    ``line_sep`` is set. Setting it also preserves line breaks inside values exactly.
    """
    options = {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "nullValue": NULL_SENTINEL,
        "mode": "FAILFAST",
    }
    tickers_df = spark.read.csv(
        path, "name string, ticker string", lineSep=line_sep, **options
    )
    if len(tickers_df.inputFiles()) != 1:
        raise ValueError(
            f"lines are numbered by their place in one file, but {path} is not one file"
        )
    return tickers_df.selectExpr(
        "monotonically_increasing_id() + 1 AS line_no", "name", "ticker"
    )
