"""Zipped CSV sources: extraction to the raw layer, a checksummed manifest, and the contract reader.

Spark lists the archives, and each is read by one task (``mapInPandas``) piece by piece, so its size
doesn't matter for memory: the task checks that the expected member is present exactly once, hashes
its bytes, strips a byte-order mark and emits its lines. Spark writes the lines as the raw CSV layer,
in several files if there are many. Archives may lie on any file system that Arrow can open.
"""

from __future__ import annotations

import hashlib
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.sources.tables import ARCHIVE_MEMBERS, CONTRACTS, contract_schema

# Functions of this module run in Python workers; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = b"\xef\xbb\xbf"
MANIFEST_SCHEMA = "source string, file_name string, member string, size_bytes long, sha256 string, error string"
LINES_SCHEMA = "source string, file int, line_no long, line string"
#: Bytes read and lines emitted at once, and lines after which the raw layer starts another file.
PIECE, LINES_AT_ONCE, FILE_LINES = 1 << 20, 50_000, 1_000_000


class ArchiveError(ValueError):
    """A missing, repeated or unreadable member, or changed bytes under a known name."""


def _source_of(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    return name[: -len(".zip")] if name.endswith(".zip") else name


@contextmanager
def _archive(path: str) -> Iterator[zipfile.ZipFile]:
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file, zipfile.ZipFile(file) as z:
        yield z


def _member_name(z: zipfile.ZipFile, member: str) -> str:
    names = [n for n in z.namelist() if n.rsplit("/", 1)[-1] == member]
    if len(names) != 1:
        raise ArchiveError(f"{'repeated' if names else 'missing'} member {member}")
    return names[0]


def _measure(path: str, member: str) -> tuple[int | None, str | None, str | None]:
    """Size and SHA-256 of the member, or what is wrong with the archive."""
    try:
        with _archive(path) as z:
            size, digest = 0, hashlib.sha256()
            with z.open(_member_name(z, member)) as file:
                while piece := file.read(PIECE):
                    size += len(piece)
                    digest.update(piece)
            bad = z.testzip() if len(z.namelist()) > 1 else None
            return (None, None, f"corrupt member {bad}") if bad is not None else (size, digest.hexdigest(), None)
    except ArchiveError as exc:
        return None, None, str(exc)
    except (zipfile.BadZipFile, zlib.error, OSError, EOFError) as exc:
        return None, None, f"unreadable archive: {exc}"


def _manifest_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            source = _source_of(path)
            member = ARCHIVE_MEMBERS.get(source, "")
            size, digest, error = _measure(path, member) if member else (None, None, f"unknown source {source}")
            rows.append((source, path.rsplit("/", 1)[-1], member, size, digest, error))
        table = pd.DataFrame(rows, columns=["source", "file_name", "member", "size_bytes", "sha256", "error"])
        yield table.astype({"size_bytes": "Int64"})


def split_lines(lines: Iterator[str], file_lines: int) -> Iterator[tuple[int, int, str]]:
    """Number CSV lines and deal them to files of about ``file_lines`` lines: (file, line_no, line).

    Every file starts with the header, and none within a quoted value that spans lines.
    """
    header, file, written, quoted = None, 0, 0, False
    for number, line in enumerate(lines):
        line = line.rstrip("\n")
        header = line if header is None else header
        if written >= file_lines and not quoted:
            file, written = file + 1, 0
            yield file, 0, header
        yield file, number, line
        written += 1
        quoted ^= (line.count('"') - line.count('\\"')) % 2 == 1


def _line_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path in pdf["path"]:
            source = _source_of(path)
            with _archive(path) as z, z.open(_member_name(z, ARCHIVE_MEMBERS[source])) as file:
                rows = split_lines(io.TextIOWrapper(file, encoding="utf-8-sig"), FILE_LINES)
                while some := list(islice(rows, LINES_AT_ONCE)):
                    table = pd.DataFrame(some, columns=["file", "line_no", "line"])
                    table.insert(0, "source", source)
                    yield table


def _archive_paths(spark: SparkSession, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").load(pattern).select("path")


def archive_manifest(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per archive matching ``pattern``: member, size, SHA-256 of the member bytes, error."""
    return _archive_paths(spark, pattern).mapInPandas(_manifest_rows, MANIFEST_SCHEMA)


def archive_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """The member lines of every archive (byte-order mark removed), numbered from 0 (the header, which every
    ``file`` of the source repeats)."""
    return _archive_paths(spark, pattern).mapInPandas(_line_rows, LINES_SCHEMA)


def contract_csv_scan(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read a raw CSV of ``source``: the header must equal the contract's source names in order;
    columns are renamed and cast (failed casts become NULL and fail the ``required`` rule later).
    The raw row is kept as JSON with the file it came from."""
    headers = [h for h, _, _ in CONTRACTS[source]]
    text = spark.read.option("header", True).option("mode", "FAILFAST").option("multiLine", True).option(
        "recursiveFileLookup", True).csv(path)
    if text.columns != headers:
        raise ArchiveError(f"{source}: header {text.columns} does not match the contract {headers}")
    schema = contract_schema(source)
    typed = [F.col(f"`{h}`").try_cast(f.dataType).alias(f.name) for h, f in zip(headers, schema.fields)]
    return text.select(
        *typed,
        F.to_json(F.struct(*[F.col(f"`{h}`") for h in headers])).alias("_raw"),
        F.col("_metadata.file_path").alias("_file"),
    )
