"""CSV import and export: report files, dated archive exports, legacy exports,
bundled region snapshots and headerless mapping files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.columns import trim_ws, unpack_list

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
               "encoding": "UTF-8"}


def stamp(run_date: dt.date | None) -> str:
    """The 'MMddyyyy' stamp used in export names."""
    return run_date.strftime("%m%d%Y") if run_date else ""


def pack_arrays(df: DataFrame, sep: str = ">") -> DataFrame:
    """Array columns joined with ``sep`` so the frame fits a CSV file.  An
    empty list packs to '' and a NULL list stays NULL."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            c = F.col(f.name)
            cols.append(F.when(c.isNull(), F.lit(None).cast("string"))
                        .otherwise(F.array_join(c, sep)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", null_value: str | None = None,
              run_date: dt.date | None = None) -> str:
    """Write ``df`` with a header; arrays are packed first.  With ``run_date``
    the output folder name is stamped '<path>_MMddyyyy'.  Returns the path.
    An existing folder is an error unless the caller asks for another
    ``mode`` ('append', or 'overwrite' to replace it).

    Each task writes its own part file, so the export scales with the data;
    text with quotes, commas, line breaks or non-Latin script is quoted.
    """
    if run_date is not None:
        path = f"{path.rstrip('/')}_{stamp(run_date)}"
    w = pack_arrays(df).write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        if k != "multiLine":
            w = w.option(k, v)
    if null_value is not None:
        w = w.option("nullValue", null_value)
    # Spark trims values on write unless told otherwise; keep text exact.
    w = (w.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("emptyValue", '""'))
    w.csv(path)
    return path


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   null_value: str | None = None, sep: str = ">") -> DataFrame:
    """Read CSV exports with an explicit schema; packed array columns are
    split back into lists ('' gives an empty list)."""
    flat = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType)
                                       else f.dataType, True) for f in schema.fields])
    r = spark.read.schema(flat)
    for k, v in CSV_OPTIONS.items():
        r = r.option(k, v)
    if null_value is not None:
        r = r.option("nullValue", null_value)
    df = r.csv(list(paths) if not isinstance(paths, str) else paths)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(unpack_list(F.col(f.name), sep).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# -- bundled region snapshots -------------------------------------------------------

REGION_CSV_COLUMNS = ["download_date", "region", "fregname", "totalposts", "subregion",
                      "fsubregname", "subposts"]
REGION_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REGION_CSV_COLUMNS])


def read_region_snapshots(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Load dated region snapshot files into the region count table's form."""
    r = (spark.read.schema(REGION_CSV_SCHEMA).option("header", "true").option("escape", '"')
         .option("multiLine", "true").option("encoding", "UTF-8"))
    df = r.csv(list(paths) if not isinstance(paths, str) else paths)
    # A CRLF file leaves a carriage return on the last field of each line.
    last = F.regexp_replace(F.col("subposts"), "\r$", "")
    return df.select(
        F.try_to_date(F.col("download_date"), "MMddyyyy").alias("downloaddate"),
        F.lit(None).cast("string").alias("downloadtime"),
        F.col("region"), F.col("fregname").alias("freg"),
        F.col("subregion"), F.col("fsubregname").alias("fsubreg"),
        F.col("totalposts").try_cast("long").alias("totalregposts"),
        last.try_cast("long").alias("subposts"))


# -- headerless key/value mappings ----------------------------------------------------------

def read_mapping(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Headerless raw,mapped CSV; a later line wins for a repeated raw value.

    Values are kept exactly: case, outer spaces, quotes, line breaks and the
    text 'NA'; an empty value is empty text.  Files may hold quoted line
    breaks, so each is read by one task and row ids follow its lines.
    """
    schema = T.StructType([T.StructField("raw_value", T.StringType(), True),
                           T.StructField("mapped_value", T.StringType(), True)])
    df = (spark.read.schema(schema).option("header", "false").option("escape", '"').option("multiLine", "true")
          .option("lineSep", line_sep).csv(path))
    order = F.struct(F.input_file_name(), F.monotonically_increasing_id())
    rows = df.select(*[F.coalesce(c, F.lit("")).alias(c) for c in df.columns], order.alias("line"))
    return rows.groupBy("raw_value").agg(F.max_by("mapped_value", "line").alias("mapped_value"))


def read_mappings(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Several mapping files as one table; ``paths`` names the file of each kind."""
    parts = [read_mapping(spark, path).select(F.lit(kind).alias("kind"), "raw_value", "mapped_value")
             for kind, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


# -- older job-board export -------------------------------------------------------------------

LEGACY_COLUMNS = ["job-company-name", "job-company-location", "postdate", "num_applicants",
                  "num_vacancies", "num_reviewed", "num_shortlist", "num_rejected",
                  "experience_needed", "career_level", "job_type", "education_level", "gender",
                  "travel_frequency", "languages", "vacancies", "job_roles", "industries",
                  "requirements"]
LEGACY_LIST_COLUMNS = ["languages", "job_roles", "industries", "requirements"]
LEGACY_COUNT_COLUMNS = ["num_applicants", "num_vacancies", "num_reviewed", "num_shortlist",
                        "num_rejected"]


def literal_text(c: Column, prefix: str = "b") -> Column:
    """Text of a printed Python literal such as b'Cairo' (other text stays as it is).

    In a bytes literal, runs of escapes such as \\xd8\\xb4 are UTF-8; in a
    string literal each is one character.
    """
    literal = rf"(?s)^{prefix}(['\"])(.*)\1$"
    is_bytes = c.startswith("b")
    tokens = F.regexp_extract_all(F.regexp_replace(c, literal, "$2"),
                                  F.lit(r"(?s)(?:\\x[0-9a-fA-F]{2})+|\\.|[^\\]+|\\$"), F.lit(0))

    def plain(t: Column) -> Column:
        raw = F.unhex(F.replace(t, F.lit("\\x"), F.lit("")))
        return (F.when(t.rlike(r"^\\x[0-9a-fA-F]{2}"),
                       F.when(is_bytes, F.make_valid_utf8(raw.cast("string")))
                       .otherwise(F.decode(raw, "ISO-8859-1")))
                .when(t == "\\n", "\n").when(t == "\\t", "\t").when(t == "\\r", "\r")
                .when(t.startswith("\\") & (F.length(t) == 2), F.substring(t, 2, 1)).otherwise(t))

    return F.when(c.rlike(literal), F.array_join(F.transform(tokens, plain), "")).otherwise(c)


def bracketed_items(c: Column) -> Column:
    """Items of a printed Python list such as "['a', b'c']"; "[]" is empty."""
    inner = F.regexp_replace(trim_ws(c), r"^\[|\]$", "")
    item = "b?'(?:[^'\\\\]|\\\\.)*'" + '|b?"(?:[^"\\\\]|\\\\.)*"'
    items = F.regexp_extract_all(inner, F.lit(item), F.lit(0))
    return F.when(c.isNotNull(), F.transform(items, lambda x: literal_text(x, "b?")))


def read_legacy_export(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The older job-board export: byte-string literals, bracketed lists,
    'M/d/yyyy' dates with or without a time, and counts with thousands commas.

    Its 19 columns are found by their header names; further columns are
    skipped and absent ones are NULL."""
    r = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
         .option("nullValue", "NA"))
    df = r.csv(list(path) if not isinstance(path, str) else path)
    cols = []
    for c in LEGACY_COLUMNS:
        col = F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string")
        name = c.replace("-", "_")
        if c in LEGACY_LIST_COLUMNS:
            cols.append(bracketed_items(col).alias(name))
        elif c in LEGACY_COUNT_COLUMNS:
            cols.append(F.regexp_replace(literal_text(col), ",", "").try_cast("long").alias(name))
        elif c == "postdate":
            day = F.regexp_extract(literal_text(col), r"^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:\s|$)", 1)
            cols.append(F.try_to_date(day, "M/d/yyyy").alias(name))
        else:
            cols.append(literal_text(col).alias(name))
    return df.select(*cols)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> str:
    """Write one file set per value of ``by``; only the written values'
    partitions are replaced (dynamic partition overwrite), so a rerun for one
    subregion rewrites that subregion's part of the folder and nothing else.
    Rows are first brought together by value; adaptive execution splits large
    values over several tasks, so the files per value follow its size."""
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))
    return path
