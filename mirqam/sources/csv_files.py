"""Write CSV files with headers, compatible with spreadsheets and pandas.

Quotes are escaped by doubling, and quoted cells may span lines. Spark's defaults would escape with
backslashes and trim whitespace.
"""

from pyspark.sql import DataFrame

from mirqam.sources.filesystem import overwrite_writer

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files and return a DataFrame that reads them back.

    All values round-trip except empty strings, which CSV cannot distinguish from null.
    """
    overwrite_writer(df, path).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS
    )
    # charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from quoted cells.
    return df.sparkSession.read.csv(
        path, df.schema, multiLine=True, charToEscapeQuoteEscaping='"', **_CSV_OPTIONS
    )
