"""Lossless exports for tools that cannot read Parquet.

Text formats lose things: an empty text becomes NULL, spaces are trimmed, a
line break splits a record. So every value is written as text in which a
backslash starts one of a few marks: `\\N` for NULL, `\\E` for an empty text, and
`\\n`, `\\r` and `\\b` for a line feed, a carriage return and a backslash inside a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.sinks import replace_folder

NULL, EMPTY = "\\N", "\\E"
# The backslash comes first when writing and last when reading.
MARKS = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]
TEXT_FORMATS = {
    "csv": {
        "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"encoding": "UTF-8"},
}
TYPED_FORMATS = ("parquet", "orc")


def _written(column: Column) -> Column:
    text = column.cast("string")
    for plain, mark in MARKS:
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return F.when(column.isNull(), NULL).when(text == "", EMPTY).otherwise(text)


def _read(text: Column, kind: T.DataType) -> Column:
    plain = F.when(text == EMPTY, "").otherwise(text)
    for character, mark in reversed(MARKS):
        plain = F.replace(plain, F.lit(mark), F.lit(character))
    return F.when(text != NULL, plain).cast(kind)


def export_table(df: DataFrame, path: str, fmt: str = "csv", options: dict[str, str] | None = None) -> DataFrame:
    """Replace the folder at `path` with the rows of `df` in a format of choice, and read them back as they were.

    `options` are Spark's options of that format, such as `sep` or
    `compression`. Columns hold single values, not arrays or structs, in csv
    and json. A format that is not known to keep everything is refused.
    """
    if fmt not in TEXT_FORMATS and fmt not in TYPED_FORMATS:
        raise ValueError(f"cannot export as {fmt}; choose from {', '.join([*TEXT_FORMATS, *TYPED_FORMATS])}")
    text = fmt in TEXT_FORMATS
    settings = TEXT_FORMATS.get(fmt, {}) | (options or {})
    rows = df.select(*[_written(df[c]).alias(c) for c in df.columns]) if text else df
    replace_folder(df.sparkSession, path, lambda folder: rows.write.format(fmt).options(**settings).save(folder))
    stored = T.StructType([T.StructField(f.name, T.StringType() if text else f.dataType) for f in df.schema])
    back = df.sparkSession.read.format(fmt).options(**settings).schema(stored).load(path)
    return back.select(*[_read(back[f.name], f.dataType).alias(f.name) for f in df.schema]) if text else back
