"""Checks of delivered files and the versioned writers, on a small set of files made up for
the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from client_rows import client_rows, told
from farolkit.constants import ENFORCED_FIELDS
from farolkit.operators import deliveries, quality
from farolkit.plans.export import export_action_lists
from farolkit.plans.publish import publish_month, read_published
from farolkit.sources.tables import load_tables
from farolkit.storage import latest_version

JAN, FEB = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
FIELDS = [*ENFORCED_FIELDS, "portfolio"]


def line(client, line_id, extract, number, landed, income="2000"):
    values = {"client_id": client, "client_name": "Ana Souza", "last_movement_date": "15/01/2024", "account_type": "Conta Corrente", "income_value": income,
              "income_date": "01/01/2024", "score_band": "N02", "final_stage": "01", "max_delay_days": "0", "has_valid_contact": "1", "agency_is_main": "1"}
    return (line_id, extract, number, landed, *[values.get(f) for f in FIELDS])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deliveries"))
    soon, late = dt.datetime(2024, 2, 2), dt.datetime(2024, 3, 20)
    # File 2 replaces file 1; file 3 is an upload without a score band; file 4 is a good upload.
    files = [(1, "0001", JAN, "rows", 1, soon, None), (2, "0001", JAN, "rows", 1, late, 1), (3, "0002", JAN, "upload", 3, soon, None),
             (4, "0003", JAN, "upload", 2, soon, None), (5, "0001", FEB, "rows", 1, dt.datetime(2024, 3, 2), None)]
    rows = [line("10", 1, 1, 1, soon), line("11", 2, 1, 2, soon), line("10", 3, 2, 1, late, income="900"), line("12", 4, 2, 2, late),
            line("12", 4, 2, 2, late), line(None, 5, 5, 1, dt.datetime(2024, 3, 2))]
    good = [f.encode() for f in line("20", 0, 0, 0, soon)[4:-1]]
    header = ";".join(ENFORCED_FIELDS).encode()
    uploads = [(3, 0, b"client_id;client_name"), (3, 1, b"1;Rui"), (4, 0, header), (4, 1, b";".join(good)), (4, 2, b";".join([b"", *good[1:]])),
               (4, 3, b";".join([*good, b"more"])), (4, 4, b'21;"Lima; Eva"')]
    layouts = [(layout, f, f) for layout in (1, 2, 3) for f in FIELDS]
    branches = [(code, f"Branch {code}", "Sul", opened, closed) for code, opened, closed in [
        ("0001", dt.date(2000, 1, 1), None), ("0002", dt.date(2000, 1, 1), None), ("0003", dt.date(2000, 1, 1), FEB),
        ("0004", dt.date(2024, 2, 10), None), ("0005", None, None), ("0006", dt.date(2024, 3, 1), None)]]
    for name, data, schema in [
        ("extract_files", [(*f[:5], None, *f[5:]) for f in files], "extract_id bigint, branch_code string, ref_date date, delivery string, layout_id bigint, "
                                                                    "declared_rows bigint, uploaded_at timestamp_ntz, replaces_extract_id bigint"),
        ("holding_rows", rows, "line_id bigint, extract_id bigint, line_no bigint, loaded_at timestamp_ntz, " + ", ".join(f"{f} string" for f in FIELDS)),
        ("upload_lines", [(e, n, bytearray(b)) for e, n, b in uploads], "extract_id bigint, line_no bigint, line_bytes binary"),
        ("field_layouts", layouts, "layout_id bigint, logical_field string, source_header string"),
        ("branches", branches, "branch_code string, branch_name string, region string, opened_on date, closed_on date"),
    ]:
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return load_tables(spark, folder)


def test_branches_missing_from_a_month(tables):
    found = told(deliveries.missing_deliveries(tables), "branch_code", "ref_date", "files", "last_ref_date")
    assert sorted(found) == [("0002", JAN, 1, None), ("0002", FEB, 0, None), ("0004", FEB, 0, None)]


def test_faulty_upload_lines_have_their_reason(tables):
    assert sorted(told(deliveries.upload_line_quarantine(tables))) == [
        (3, 1, "rejected_file", 2, 2), (4, 2, "missing_client_id", 11, 11), (4, 3, "too_many_fields", 12, 11)]


def test_clients_restated_after_close(tables):
    found = {r.client_id: (r.farol_at_close, r.farol_now) for r in deliveries.restated_clients(tables).where("branch_code = '0001'").collect()}
    assert found == {"10": ("Verde", "Vermelho"), "11": ("Verde", None), "12": (None, "Verde")}
    assert deliveries.restated_clients(tables, close_days=400).count() == 0


def test_changes_of_a_resent_file(tables):
    changes = {r.field: tuple(r)[2:] for r in deliveries.resend_changes(tables).collect()}
    assert len(changes) == 18 and changes["income_value"] == (1, 1, 1, 1, 1)
    assert all(rest == (1, 1, 0, 1, 1) for field, rest in changes.items() if field != "income_value")


def test_screened_lines_are_written_apart(tables, tmp_path):
    for _ in range(2):  # a rerun adds a version and changes nothing
        bad, clean = quality.write_screened_lines(tables, str(tmp_path / "bad"), str(tmp_path / "clean"))
    assert bad.endswith("version=2")
    assert sorted(told(tables.spark.read.parquet(bad), "line_id", "reason")) == [
        (1, "superseded_file"), (2, "superseded_file"), (4, "repeated_line"), (5, "missing_client_id")]
    kept = tables.spark.read.parquet(clean)
    assert sorted(told(kept, "line_id")) == [(3,), (4,)] and kept.columns == tables.holding_rows.columns


def test_months_with_rejected_files_are_held_back(tables, tmp_path):
    # Another file of branch 0003 was rejected: its January is incomplete.
    catalog = tables.extract_files.union(tables.extract_files.where("extract_id = 3").withColumns({"extract_id": F.lit(6).cast("long"), "branch_code": F.lit("0003")}))
    incomplete = tables.replaced(**{n: tables.table(n) for n in ("holding_rows", "upload_lines", "field_layouts")}, extract_files=catalog)
    path = str(tmp_path / "published")
    assert read_published(tables.spark, path, "2024-01-31") is None
    assert {r.branch_code for r in publish_month(incomplete, path, "2024-01-31").collect()} == {"0001"}
    assert {r.branch_code for r in publish_month(tables, path, "2024-01-31").collect()} == {"0001", "0003"}
    assert {r.branch_code for r in read_published(tables.spark, path, "2024-01-31").collect()} == {"0001", "0003"}


def test_export_has_a_folder_for_each_branch_with_rows(spark, tmp_path):
    rows = client_rows(spark, dict(client_id="1", client_name="Ana Souza", farol="Verde"), dict(client_id="2", client_name="Rui Lima", farol="Verde", branch_code="0002"))
    path = str(tmp_path / "lists")
    branches = lambda folder: sorted(f for f in os.listdir(folder.removeprefix("file:")) if f.startswith("branch_code="))
    assert branches(export_action_lists(rows, path)) == ["branch_code=0001", "branch_code=0002"]
    folder = export_action_lists(rows.where("branch_code = '0002'"), path)
    assert branches(folder) == ["branch_code=0002"] and latest_version(spark, path).endswith("version=2")
    assert told(spark.read.parquet(folder), "rank", "client_name") == [(1, "Rui L.")]
