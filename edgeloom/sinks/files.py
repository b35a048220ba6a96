"""CSV and text file sinks. Each writer returns a DataFrame that reads back the written files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, nullif, split

from edgeloom.functions.columns import field
from edgeloom.sources.files import csv_reader


def write_csv(
    rows: DataFrame, path: str, delimiter: str = ",", header: bool = True
) -> DataFrame:
    """Write CSV with nulls as unquoted empty fields, empty strings quoted, and whitespace preserved."""
    rows.write.csv(
        path,
        sep=delimiter,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    has_string_cols = any(spark_type == "string" for _, spark_type in rows.dtypes)
    return (
        csv_reader(rows.sparkSession, delimiter, header, multi_line=has_string_cols)
        .schema(rows.schema)
        .csv(path)
    )


def write_delimited(rows: DataFrame, path: str, delimiter: str = "\t") -> DataFrame:
    """Write one line per row, without quoting. Values must not contain the delimiter or line breaks."""
    string_cols = [
        coalesce(field(name).cast("string"), lit("")) for name in rows.columns
    ]
    rows.select(concat_ws(delimiter, *string_cols)).write.text(path)
    parts = split("value", re.escape(delimiter))
    typed_cols = [
        nullif(parts[i], lit("")).cast(c.dataType).alias(c.name)
        for i, c in enumerate(rows.schema)
    ]
    return rows.sparkSession.read.text(path).select(*typed_cols)
