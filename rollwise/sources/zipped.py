"""Ingest of delivered tables: header CSV files inside zip archives.

Archives are read in place (never extracted or deleted) as streams from the
shared file system, so their size is not bounded by memory. A zip cannot be split, so one
task unpacks each archive; it only cuts the text into blocks of whole records, which
are dealt to all tasks for parsing. A store that only Spark's own readers can open
goes through the ``binaryFile`` source, which holds an archive (2 GB at most) whole.
There Python's C-accelerated ``csv`` module only splits records into
text fields; typing and validation happen in Spark expressions against the
declared schema. Records with a wrong field count, an unparsable value or a
missing first column go to a quarantine output instead of the table.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, chain, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rollwise.session import local_path
from rollwise.sources.sinks import write_table

RECORD_SCHEMA = "TABLE_NAME string, LINE long, FIELDS array<string>"
BLOCK_SCHEMA = "TABLE_NAME string, LINE long, HEADER array<string>, TEXT string"
BATCH_ROWS = 20_000


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path``, as Spark writes paths, and the path in it."""
    local = local_path(path)
    if local is None:
        return pafs.FileSystem.from_uri(quote(path, safe=":/@%"))
    return pafs.LocalFileSystem(), "/" + local.lstrip("/")


def streams_from(path: str) -> bool:
    """Whether files under ``path`` can be opened as streams, without Spark's readers."""
    try:
        fs, inner = open_store(path)
        return fs.get_file_info(inner).type != pafs.FileType.NotFound
    except (pa.ArrowException, OSError, ValueError):
        return False


def whole_records(lines: Iterator[str], rows: int) -> Iterator[tuple[int, str]]:
    """Cut CSV lines into texts of about ``rows`` lines, none of which ends inside a record; each with its first record's number."""
    first = 1
    while part := list(islice(lines, rows)):
        text, n = "".join(part), len(part)
        if '"' in text:  # a quoted field may hold line ends
            taken: list[str] = []
            for n, _ in enumerate(csv.reader(taken.append(line) or line for line in chain(part, lines)), start=1):
                if len(taken) >= len(part):
                    break
            text = "".join(taken)
        yield first, text
        first += n


def _block_reader(rows: int):
    """Unpacks archives, given by path or content, into blocks of CSV text."""
    schema = pa.schema([("TABLE_NAME", pa.string()), ("LINE", pa.int64()), ("HEADER", pa.list_(pa.string())), ("TEXT", pa.string())])

    def opened(source: str | bytes):
        if not isinstance(source, str):
            return io.BytesIO(source)
        fs, path = open_store(source)
        return io.BufferedReader(fs.open_input_file(path), 1 << 20)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            with opened(source) as file, zipfile.ZipFile(file) as archive:
                for member in archive.namelist():
                    if member.endswith("/"):
                        continue
                    name = member.rsplit("/", 1)[-1]
                    table = name[:-4] if name.lower().endswith(".csv") else name
                    with archive.open(member) as raw:
                        lines = iter(io.TextIOWrapper(raw, encoding="utf-8", newline=""))
                        header = next(csv.reader(lines), [])
                        for line, text in whole_records(lines, rows):
                            yield pa.RecordBatch.from_pylist([{"TABLE_NAME": table, "LINE": line, "HEADER": header, "TEXT": text}], schema=schema)

    return blocks


def _record_parser(columns: Mapping[str, Sequence[str]]):
    """Parses blocks of CSV text into records.

    Fields of the tables in ``columns`` come in the order given there, found by the file's
    header. A record with too few or too many fields stays as it is, and one too long to pass.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            header, wanted = block["HEADER"], columns.get(block["TABLE_NAME"])
            found = list(csv.reader(io.StringIO(block["TEXT"], newline="")))
            if wanted and header != list(wanted):
                places = [header.index(c) if c in header else None for c in wanted]
                found = [
                    ["" if p is None else rec[p] for p in places] if len(rec) == len(header) else rec + [""] * max(1, len(places) + 1 - len(rec))
                    for rec in found
                ]
            values = pa.array(list(chain.from_iterable(found)), pa.string())
            values = pc.if_else(pc.equal(values, ""), pa.scalar(None, pa.string()), values)
            ends = pa.array([0, *accumulate(map(len, found))], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["TABLE_NAME"]] * len(found), pa.string()), pa.array(range(block["LINE"], block["LINE"] + len(found)), pa.int64()), pa.ListArray.from_arrays(ends, values)],
                names=["TABLE_NAME", "LINE", "FIELDS"],
            )

    return records


def zip_csv_records(spark: SparkSession, archive_dir: str, columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Every data record of every CSV in every ``*.zip`` under ``archive_dir``:
    TABLE_NAME (the member's file name without ``.csv``), LINE, FIELDS. Fields follow
    ``columns`` for the tables named there, else the file."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(archive_dir)
    source = "path" if streams_from(archive_dir) else "content"
    blocks = archives.select(source).mapInArrow(_block_reader(BATCH_ROWS), BLOCK_SCHEMA)
    return blocks.repartition("TABLE_NAME", "LINE").mapInArrow(_record_parser(dict(columns or {})), RECORD_SCHEMA)


def typed_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast the text fields to ``schema`` and flag records that break it.

    ``_VALID`` is false for a wrong field count, a value that does not parse as
    its type, or a missing first column.
    """
    n = len(schema.fields)
    fields = F.col("FIELDS")
    typed = []
    ok = F.size(fields) == F.lit(n)
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        if isinstance(f.dataType, StringType):
            value = raw
        else:
            value = F.expr(f"try_cast(get(FIELDS, {i}) AS {f.dataType.simpleString()})")
            ok = ok & (raw.isNull() | value.isNotNull())
        typed.append(value.alias(f.name))
    ok = ok & F.get(fields, 0).isNotNull()
    return records.select("TABLE_NAME", "LINE", "FIELDS", ok.alias("_VALID"), *typed)


def ingest_zipped_tables(
    spark: SparkSession, archive_dir: str, schemas: dict[str, StructType], out_dir: str
) -> DataFrame:
    """Parse every archived table with its declared schema, columns found by name, and store it as Parquet.

    Valid records of table T go to ``{out_dir}/{T}``, rejected ones to
    ``{out_dir}/quarantine/{T}``. Returns TABLE_NAME, ROWS_READ, ROWS_REJECTED,
    ROWS_WRITTEN per table.
    """
    records = write_table(zip_csv_records(spark, archive_dir, {t: s.fieldNames() for t, s in schemas.items()}), f"{out_dir}/_records", partition_by=["TABLE_NAME"])
    report = []
    for table, schema in schemas.items():
        rows = typed_records(records.filter(F.col("TABLE_NAME") == table), schema)
        good = rows.filter(F.col("_VALID")).select(*[f.name for f in schema.fields])
        bad = rows.filter(~F.col("_VALID")).select("TABLE_NAME", "LINE", "FIELDS")
        stored = write_table(good, f"{out_dir}/{table}")
        rejected = write_table(bad, f"{out_dir}/quarantine/{table}")
        n_bad = rejected.count()
        n_good = stored.count()
        report.append((table, n_good + n_bad, n_bad, n_good))
    return spark.createDataFrame(report, "TABLE_NAME string, ROWS_READ bigint, ROWS_REJECTED bigint, ROWS_WRITTEN bigint")
