"""Read raw comma-separated extracts into typed tables.

Extracts arrive as text with a header line; columns are found by header
name, so their order may change and unknown columns may appear. Every field
is read as text (no inference: inference loses leading zeros and turns a
count column into text at the first ``NA``). Known columns are then cast to
their declared type with ``try_cast``; a value that fails becomes NULL and
its whole raw row also goes to a quarantine, with the names of the failing
columns. Unknown columns pass through as text.

Quoted fields may hold commas, doubled quotes and line breaks, so by
default files are parsed whole (``multiLine``) and parallelism comes from
the number of files. Large files are looked through first, and split across
tasks if each of their lines holds a whole record; extracts known to be like
that can skip the look (``multi_line=False``). An empty field is
NULL, a quoted empty one an empty text; in columns of other types both are NULL.
Records with too many or too few fields keep what fits and are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashlens.sources.sinks import file_size
from crashlens.sources.tables import COLUMN_TYPES

#: Column with the text of records that have too many or too few fields.
MALFORMED = "_malformed_record"
#: Columns of stored rows: whether the row is quarantined, and its raw record if so.
REJECTED, REJECTED_RECORD = "_rejected", "_rejected_record"
#: Stands for a quoted empty field while Spark reads, which would make it NULL otherwise.
QUOTED_EMPTY = "\x00"
#: Files whose header lines are read at the same time.
HEADERS_AT_ONCE = 8
#: Files of more bytes are split across tasks if each of their lines holds a whole record.
SPLIT_ABOVE_BYTES = 128 << 20

_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
#: A line of complete fields. Lines of blanks are left out, as Spark skips them only in files that it splits.
RECORD_LINE = rf"\A(?![\x00-\x20]+\z){_FIELD}(?:,{_FIELD})*+\r?\z"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def files_by_header(spark: SparkSession, path: str | list[str], options: dict[str, str]) -> dict[tuple[str, ...], list[str]]:
    """The extract's files, grouped by the columns that their header lines name.

    Spark reads the first record of each file. Files without a header line are empty and left out.
    """
    files = [unquote(file) for file in spark.read.format("text").load(path).inputFiles()]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda file: tuple(spark.read.options(**options).csv(file).columns), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        if header:
            groups.setdefault(header, []).append(file)
    return groups


def has_record_per_line(spark: SparkSession, file: str) -> bool:
    """Whether each line of the file holds a whole record, so that its rows are the same if Spark splits it."""
    lines = spark.read.option("lineSep", "\n").text(file)
    returned = F.col("value").endswith("\r")
    one_line_end = F.bool_and(returned) == F.bool_or(returned)
    return bool(lines.agg(F.bool_and(F.col("value").rlike(RECORD_LINE)) & one_line_end).first()[0])


def read_raw(
    spark: SparkSession,
    path: str | list[str],
    infer_types: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Every field of the extract as text, columns named by each file's own header.

    A column that some files lack is NULL in their rows. ``MALFORMED`` holds the
    whole record where its number of fields differs from the header's.
    ``infer_types`` lets Spark guess column types instead (an extra pass
    over the data, without ``MALFORMED``); only for extracts whose columns are not
    declared, since guessing drops leading zeros and types a column by its first values.
    ``multi_line=False`` lets Spark split every file across many tasks without
    looking through the large ones first; use it only for extracts whose quoted
    fields never hold a line break.
    """
    options = dict(CSV_OPTIONS, multiLine="true" if multi_line else "false")
    groups = files_by_header(spark, path, options)
    if infer_types:
        parts = [spark.read.options(**options | {"inferSchema": "true"}).csv(files) for files in groups.values()]
    else:
        options |= {"emptyValue": QUOTED_EMPTY, "columnNameOfCorruptRecord": MALFORMED}
        parts = []
        for header, files in groups.items():
            schema = StructType([StructField(name, StringType()) for name in [*header, MALFORMED]])
            large = [file for file in files if multi_line and file_size(spark, file) > SPLIT_ABOVE_BYTES]
            split = [file for file in large if has_record_per_line(spark, file)]
            others = sorted(set(files) - set(split))
            for some, own in ((others, options), (split, options | {"multiLine": "false"})):
                if some:
                    rows = spark.read.options(**own).schema(schema).csv(some)
                    texts = [F.when(rows[f"`{c}`"] == QUOTED_EMPTY, "").otherwise(rows[f"`{c}`"]).alias(c) for c in header]
                    parts.append(rows.select(*texts, MALFORMED))
    if not parts:
        return spark.createDataFrame([], StructType([StructField(MALFORMED, StringType())]))
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)


def typed_and_quarantine(
    raw: DataFrame, table: str, store: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(typed table, quarantined raw rows with a ``failed_columns`` array).

    Records with a wrong number of fields are quarantined too, whole in ``MALFORMED``.
    ``store`` writes the rows it is given and returns them read back. Both results then come from
    what it stored, so the extract is parsed once.
    """
    declared = COLUMN_TYPES[table]
    known = {name for name, _ in declared}
    typed_cols = []
    failures = []
    for name, kind in declared:
        if name not in raw.columns:
            typed_cols.append(F.lit(None).cast(kind).alias(name))
            continue
        text = F.col(name)
        value = text if kind == "string" else text.try_cast(kind)
        typed_cols.append(value.alias(name))
        if kind != "string":
            failures.append(F.when((text != "") & value.isNull(), F.lit(name)))
    extras = [F.col(c) for c in raw.columns if c not in known and c != MALFORMED]
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    tagged = raw.withColumn("failed_columns", failed)
    typed = tagged.select(*typed_cols, *extras)
    broken = F.size("failed_columns") > 0
    if MALFORMED in raw.columns:
        broken |= F.col(MALFORMED).isNotNull()
    if store is not None:
        record = F.when(broken, F.struct("*"))
        stored = store(tagged.select(*typed_cols, *extras, broken.alias(REJECTED), record.alias(REJECTED_RECORD)))
        return stored.drop(REJECTED, REJECTED_RECORD), stored.where(F.col(REJECTED)).select(f"{REJECTED_RECORD}.*")
    quarantine = tagged.where(broken)
    return typed, quarantine


def ingest(
    spark: SparkSession,
    sources: Mapping[str, str | list[str]],
    out: str,
    multi_line: bool = True,
) -> dict[str, DataFrame]:
    """Read each table's extract, write it typed as Parquet, quarantine failures.

    ``sources`` maps a table name to its extract file(s) or folder. Writes
    ``out/<table>`` (typed) and ``out/quarantine/<table>`` per table and
    returns the typed tables as read back.
    """
    from crashlens.sources.sinks import write_table

    out = out.rstrip("/")
    result = {}
    for table, path in sources.items():
        typed, quarantine = typed_and_quarantine(read_raw(spark, path, multi_line=multi_line), table)
        write_table(typed, f"{out}/{table}")
        write_table(quarantine, f"{out}/quarantine/{table}")
        result[table] = spark.read.parquet(f"{out}/{table}")
    return result
