"""Zipped CSV sources: read in pieces, split into several raw files, and checked."""

import zipfile

import pytest

from gridlytics.plans.io_jobs import ingest_archives
from gridlytics.sources import archives
from gridlytics.sources.tables import ARCHIVE_MEMBERS, CONTRACTS

# Made up for the test: the first column counts rows, and a quoted name spans two lines.
STATION_ROWS = ['%d,north,1,"two\n ""lines""",street,4,08:00,2025-05-01' % i for i in range(7)]


def write_archives(folder, members=ARCHIVE_MEMBERS):
    for source, member in members.items():
        header = ",".join(name for name, _, _ in CONTRACTS[source])
        rows = STATION_ROWS if source == "station" else ["," * header.count(",")] * 3
        with zipfile.ZipFile(folder / f"{source}.zip", "w") as z:
            z.writestr(member, archives.BOM + "\n".join([header, *rows, ""]).encode())


def test_each_raw_file_has_the_header_and_whole_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "FILE_LINES", 3)
    write_archives(tmp_path)
    found = ingest_archives(spark, f"{tmp_path}/*.zip", f"{tmp_path}/raw", f"{tmp_path}/manifest", "2025-06-01").collect()
    assert {r.source: r.row_count for r in found} == {s: 7 if s == "station" else 3 for s in ARCHIVE_MEMBERS}
    raw = archives.contract_csv_scan(spark, str(next((tmp_path / "raw").glob("*/*/source=station"))), "station")
    assert sorted(r.station_id for r in raw.collect()) == list(range(7))
    assert raw.select("_file").distinct().count() > 2


def test_an_archive_without_its_member_is_refused(spark, tmp_path):
    write_archives(tmp_path, ARCHIVE_MEMBERS | {"bms": "other.csv"})
    with pytest.raises(archives.ArchiveError, match="missing member bms_readings.csv"):
        ingest_archives(spark, f"{tmp_path}/*.zip", f"{tmp_path}/raw", f"{tmp_path}/manifest", "2025-06-01")
    assert not (tmp_path / "raw").exists()
