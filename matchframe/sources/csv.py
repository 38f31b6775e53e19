"""CSV readers for feeds delivered as text files.

``read_csv`` infers column types from the data (one extra pass over the files).
``read_csv_with_missing_tokens`` reads files whose quoted fields span lines and whose missing
values are spelled with any of the usual tokens, then types the columns from a declared
schema. Multi-line parsing cannot split one file between tasks, so parallelism comes from
the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchframe.operators.cleaning import typed_from_text

# Field values that mean "missing" (the pandas reader's default list).
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null"]


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed CSV files; column types are inferred unless ``schema`` is given.
    Empty fields read as NULL and text is kept exactly, spaces included."""
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_with_missing_tokens(spark: SparkSession, path: str, schema: StructType,
                                 missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Read headed CSV files with quoted line breaks and doubled quotes; any field equal to
    one of ``missing`` becomes NULL, then columns get the types of ``schema``."""
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .schema(text_schema).csv(path))
    tokens = list(missing)
    cleaned = {f.name: F.when(~F.col(f.name).isin(tokens), F.col(f.name)) for f in schema.fields}
    rows = raw.withColumns(cleaned)
    typed = {f.name: typed_from_text(F.col(f.name), f.dataType.simpleString())
             for f in schema.fields if not isinstance(f.dataType, StringType)}
    return rows.withColumns(typed).select(*schema.fieldNames())
