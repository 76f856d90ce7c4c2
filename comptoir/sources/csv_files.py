"""CSV exchange files: read by header name, write with a header in a fixed order.

Both directions keep values byte for byte: spaces are not trimmed, doubled
quotes are the escape, and NULL is told apart from the empty string. NULL is
written as the unquoted marker ``\\N`` (PostgreSQL's COPY convention) and the
empty string as a quoted empty field; a field that is simply empty also reads
as NULL, so files from other writers load as expected. A value that reads like
the marker itself is written with one more backslash, which reading takes off.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = False) -> DataFrame:
    """Read CSV files as text, binding ``columns`` by header name, never inferring types.

    A quoted empty field reads as '', the marker and an empty field as NULL. ``multiline``
    allows newlines inside quoted values, at the cost of not splitting files.
    """
    reader = spark.read.options(**_COMMON).option("inferSchema", "false").option("multiLine", str(multiline).lower())
    df = reader.option("nullValue", NULL_MARKER).option("emptyValue", "").csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    return df.select(*[F.regexp_replace(F.col(f"`{c}`"), r"^\\(\\+N)\z", "$1").alias(c) for c in columns])


def read_csv_folder(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """The rows of all CSV files of a folder as text, with ``fichier``, the file's name, and ``recu_le``, when it was last written (UTC).

    Each file's own header says where its columns are; columns that aren't asked
    for are ignored, and a file that lacks one is an error. An empty field is NULL or
    the empty string. Quoted values may hold line breaks, so a file is read by one task;
    in files whose lines end in CR LF, such breaks inside values are read as LF.
    """
    row = F.monotonically_increasing_id()
    lines = spark.read.text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start", row.alias("row"))
    firsts = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "row").alias("header"))
    files: dict[str, list[str]] = {}
    for file in firsts.collect():  # one row for each file, as in a listing of the folder
        files.setdefault(file.header.removeprefix("\ufeff"), []).append(unquote(file.file_path))

    parts = []
    for header, paths in files.items():
        names = next(csv.reader([header]))
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{paths[0]} lacks columns {missing}")
        schema = ", ".join(f"c{k} string" for k in range(len(names)))
        reader = spark.read.schema(schema).options(**_COMMON).option("multiLine", "true").option("emptyValue", "")
        rows = reader.csv(paths if len(files) > 1 else folder)
        name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
        written = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
        parts.append(rows.select(*(F.col(f"c{names.index(c)}").alias(c) for c in columns), name.alias("fichier"), written.alias("recu_le")))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns) + ", fichier string, recu_le timestamp_ntz")
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together


def write_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``columns`` of ``df`` as UTF-8 CSV with a header, replacing earlier content."""
    out = df.select(*[F.regexp_replace(F.col(c).cast("string"), r"^(\\+N)\z", r"\\$1").alias(c) for c in columns])
    (
        out.write.mode("overwrite")
        .options(**_COMMON)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", '""')
        .csv(path)
    )
