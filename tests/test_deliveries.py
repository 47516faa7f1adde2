"""Deliveries in several files and forms lose no row.  All records are made up."""

import json
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerlint.catalog import Catalog, SourceSpec
from ledgerlint.operators.rules import parse_parameters
from ledgerlint.plans import apply, validation
from ledgerlint.plans.ledger import Ledger
from ledgerlint.session import new_work_dir
from ledgerlint.sources.files import SourceError, read_json_source, read_workbook_folder
from ledgerlint.sources.jdbc import identifier_quote, read_table
from ledgerlint.sources.loader import load_source

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(path, sheets):
    """Write ``{sheet name: rows of texts}`` as a minimal workbook."""
    names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
    links = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>',
        )
        for i, rows in enumerate(sheets.values(), 1):
            cells = "".join(
                "<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in row) + "</row>" for row in rows
            )
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>')


def test_each_json_file_is_read_by_its_own_form(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"k": 1, "v": "a"}, {"k": 2, "v": "b"}], indent=2))
    (tmp_path / "b.json").write_text('{"k": 3, "v": "c"}\n{"k": 4, "w": 1}\n{"k": 5}\n')
    (tmp_path / "c.json").write_text(" " * (1 << 20) + "\n[" + json.dumps({"k": 6}) + "]")
    assert sorted(r.k for r in read_json_source(spark, str(tmp_path)).collect()) == [1, 2, 3, 4, 5, 6]
    (tmp_path / "d.json").write_text("nothing")
    with pytest.raises(SourceError):
        read_json_source(spark, str(tmp_path))


def test_workbook_columns_are_matched_by_name(spark, tmp_path):
    workbook(tmp_path / "a.xlsx", {"One": [["id", "name"], ["1", "x"]], "Two": [["id"], ["9"]]})
    workbook(tmp_path / "B.XLSX", {"One": [["name", "id", "more"], ["y", "2", "m"]], "Two": [["id"], ["8"]]})
    rows = read_workbook_folder(spark, str(tmp_path)).collect()
    assert {(r.id, r.name, r.more) for r in rows} == {("1", "x", None), ("2", "y", "m")}
    named = load_source(spark, SourceSpec("file", file_path=str(tmp_path / "a.xlsx"), sheet_name="Two"))
    assert [tuple(r) for r in named.collect()] == [("9",)]


@pytest.mark.parametrize("parts", [1, 4, 30])
def test_key_ranges_are_disjoint_complete_and_even(spark, parts):
    url, options = f"jdbc:derby:memory:k{uuid.uuid4().hex[:8]};create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    keys = ["o'neil", "", "Z", "ä"] + ["same"] * 40 + [f"K{i:03d}" for i in range(100)]
    table = spark.createDataFrame([(k,) for k in keys], "k string")
    table.write.format("jdbc").option("url", url).option("createTableColumnTypes", "k VARCHAR(20)").option("dbtable", "T").options(**options).save()
    back = read_table(spark, url, "T", key="k", parts=parts, options=options)
    sizes = [len(part) for part in back.rdd.glom().collect()]
    assert sorted(map(str, keys)) == sorted(str(r.k) for r in back.collect())
    assert max(sizes) <= 40 + 2 * 142 // parts and identifier_quote("jdbc:mysql://h/d") == "`"


def test_blank_parameters_are_malformed():
    assert [parse_parameters(x)[1] for x in (None, "", "  ", "{}")] == ["absent", "absent", "malformed", "ok"]


def test_a_run_reads_each_source_once(spark, tiny):
    reads = []

    class Counting(Catalog):
        def table(self, name):
            reads.append(name)
            return super().table(name)

    ledger = Ledger.from_folder(spark, tiny, new_work_dir(spark, "ledger"))
    outcome = validation.run_validation(ledger, Counting(spark, tiny))
    assert sorted(reads) == ["accounts", "business_units", "prices", "products"]
    assert not [f for f in outcome.plan.violations.inputFiles() if tiny in f]


def test_reading_one_run_opens_its_folder_only(spark, tiny):
    ledger = Ledger.from_folder(spark, tiny, new_work_dir(spark, "ledger"))
    rows = ledger.base_results.limit(5)
    for run in (9001, 9002):
        ledger.write_results(run, rows.withColumn("run_id", F.lit(run).cast("bigint")))
    assert ledger.results(run_id=9001).count() == 5
    own = [f for f in ledger.results(run_id=9001).inputFiles() if "/results/run_id=" in f]
    assert own and all("run_id=9001" in f for f in own)
    # A writer stopped between its files and the index: the next attempt enters them.
    path = f"{ledger.root}/results/run_id=9003/attempt-1"
    rows.withColumn("run_id", F.lit(9003).cast("bigint")).write.parquet(path)
    assert ledger.results(run_id=9003).count() == 0
    ledger.write_results(9003, rows.limit(0))
    assert ledger.results(run_id=9003).count() == 5


def test_the_snapshot_applied_last_is_current(spark, tmp_path):
    target = apply.ApplyTarget(str(tmp_path))
    for run, attempt in ((3, "attempt-001"), (1, "attempt-002")):
        folder = tmp_path / "prices" / f"run_id={run}" / attempt
        folder.mkdir(parents=True)
        (folder / "_SUCCESS").touch()
    assert target.current(spark, "prices").endswith("run_id=1/attempt-002")
