"""Uploaded files: delimiter detection, quoting, byte order mark, bad bytes, blank lines
and header-only files, and the rejection of files lacking enforced fields.

All names and values below are made up for the tests; one line deliberately carries a
Latin-1 byte that is not valid UTF-8.
"""

import datetime as dt
import os
import tempfile

import pytest

from farolkit.constants import ENFORCED_FIELDS
from farolkit.operators.column_map import UnmappedFieldsError, apply_column_map
from farolkit.plans.ingest import upload_ingest, upload_ingest_report
from farolkit.sources.tables import load_tables
from farolkit.sources.uploads import input_profile, read_delimited_upload

HEADERS = ["ID", "Nome", "Mov", "Conta", "Renda", "DtRenda", "Escore", "Estagio", "Atraso", "Contato", "Principal"]
FIELDS = ["client_id", "client_name", "last_movement_date", "account_type", "income_value", "income_date",
          "score_band", "final_stage", "max_delay_days", "has_valid_contact", "agency_is_main"]


def file_lines(delim, rows, bom=False, crlf=False, trailing_empty=False):
    out = []
    for i, fields in enumerate([HEADERS] + rows):
        text = delim.join(fields).encode("utf-8")
        if i == 0 and bom:
            text = b"\xef\xbb\xbf" + text
        if crlf:
            text += b"\r"
        out.append(text)
    if trailing_empty:
        out.append(b"")
    return out


ROW = ["001", "Ana Maria Souza", "01/06/2024", "Conta Corrente", "7060", "01/01/2024", "N03", "02", "0", "1", "1"]


@pytest.fixture(scope="module")
def folder(spark):
    quoted = ['"002"', '"Souza; Ana ""Bia"""', "01/06/2024", "Conta Corrente", "7060", "01/01/2024", "N03", "02", "0", "1", "1"]
    files = {
        1: file_lines(",", [ROW]),
        2: file_lines(";", [ROW, quoted], bom=True, crlf=True, trailing_empty=True),
        3: file_lines("\t", [ROW]),
        4: file_lines("|", [ROW]),
        5: file_lines(";", []),  # header only
    }
    latin = b";".join([b"003", "Jo\xe3o Souza".encode("latin-1")] + [f.encode() for f in ROW[2:]])
    files[2].insert(2, latin)
    upload_rows = [(eid, ln, bytearray(b)) for eid, lines in files.items() for ln, b in enumerate(lines)]
    catalog = [(eid, "0001", dt.date(2024, 6, 30), f"f{eid}.csv", "upload", 1 if eid != 4 else 2, None, None, None,
                dt.datetime(2024, 7, 1), None) for eid in files]
    layouts = [(1, f, h) for f, h in zip(FIELDS, HEADERS)] + [(2, f, h) for f, h in zip(FIELDS, HEADERS) if f != "score_band"]
    d = tempfile.mkdtemp(prefix="uploads-")
    spark.createDataFrame(upload_rows, "extract_id bigint, line_no bigint, line_bytes binary").write.parquet(os.path.join(d, "upload_lines.parquet"))
    spark.createDataFrame(catalog, "extract_id bigint, branch_code string, ref_date date, file_name string, delivery string, "
                                   "layout_id bigint, declared_delimiter string, declared_encoding string, declared_rows bigint, "
                                   "uploaded_at timestamp_ntz, replaces_extract_id bigint").write.parquet(os.path.join(d, "extract_files.parquet"))
    spark.createDataFrame(layouts, "layout_id bigint, logical_field string, source_header string").write.parquet(os.path.join(d, "field_layouts.parquet"))
    return d


def test_fields_split_the_same_for_every_delimiter(spark, folder):
    t = load_tables(spark, folder)
    fields = read_delimited_upload(t.upload_lines).where("line_no = 1").collect()
    by_file = {}
    for r in fields:
        by_file.setdefault(r["extract_id"], {})[r["header"]] = r["value"]
    for eid in (1, 2, 3, 4):
        assert by_file[eid] == dict(zip(HEADERS, ROW))


def test_quotes_bad_bytes_and_blank_lines(spark, folder):
    t = load_tables(spark, folder)
    rows = {(r["line_no"], r["header"]): r["value"] for r in read_delimited_upload(t.upload_lines).where("extract_id = 2").collect()}
    assert rows[(2, "Nome")] == "Joo Souza"
    assert rows[(3, "Nome")] == 'Souza; Ana "Bia"'
    assert rows[(3, "ID")] == "002"
    assert {ln for ln, _ in rows} == {1, 2, 3}


def test_input_profile(spark, folder):
    t = load_tables(spark, folder)
    prof = {r["extract_id"]: r for r in input_profile(t.upload_lines).collect()}
    assert prof[2]["rows"] == 3 and prof[2]["columns"] == 11 and not prof[2]["is_empty"]
    assert prof[5]["rows"] == 0 and prof[5]["is_empty"]


def test_ingest_rejects_missing_enforced_fields(spark, folder):
    t = load_tables(spark, folder)
    report = {r["extract_id"]: r for r in upload_ingest_report(t).collect()}
    assert not report[4]["accepted"] and report[4]["missing_enforced"] == ["score_band"]
    assert report[5]["header_only"]
    lines = upload_ingest(t).collect()
    assert {r["extract_id"] for r in lines} == {1, 2, 3}
    typed = [r for r in lines if r["extract_id"] == 2 and r["line_no"] == 3][0]
    assert typed["income_value"] == 7060.0 and typed["has_valid_contact"] is True
    assert typed["last_movement_date"] == dt.datetime(2024, 6, 1)


def test_one_error_names_every_unmapped_field(spark):
    """Two enforced fields have no header and one has a header that the file lacks; optional fields may be missing."""
    mapping = {field: header for field, header in zip(FIELDS, HEADERS) if field not in ("client_name", "score_band")}
    file = spark.createDataFrame([tuple(ROW)], HEADERS).drop("Renda")
    with pytest.raises(UnmappedFieldsError) as error:
        apply_column_map(file, mapping)
    assert error.value.missing == ["client_name", "income_value", "score_band"]
    assert str(error.value) == "unmapped enforced fields: client_name, income_value, score_band"
    mapped = apply_column_map(spark.createDataFrame([tuple(ROW)], HEADERS), dict(zip(FIELDS, HEADERS), portfolio="Conta")).first()
    assert (mapped.client_name, mapped.portfolio, mapped.account_type, mapped.product_name) == (ROW[1], "Conta Corrente", "Conta Corrente", None)
