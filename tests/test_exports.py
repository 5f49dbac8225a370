"""CSV exports read into typed tables."""

from __future__ import annotations

import pytest
from amrflow.sources import read_export
from amrflow.sources.tables import TABLES


def write(path, headers: list[str], *rows: dict[str, str]) -> str:
    def quoted(value: str) -> str:
        return '"' + value.replace('"', '""') + '"'

    lines = [",".join(map(quoted, headers))]
    lines += [",".join(quoted(row.get(h.strip(), "")) for h in headers) for row in rows]
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_ids_stay_text_and_misfits_are_set_aside(spark, tmp_path):
    names = [field.split()[0] for field in TABLES["assay_records"].split(", ")]
    headers = ["more", *(f"  {n} " for n in reversed(names))]
    # invented assay rows: the second has a number that is none
    path = write(tmp_path / "assays.csv", headers,
                 {"assay_id": "7", "sample_id": "90471.1000", "antibiotic": ' a "b",\nc ', "measurement_value": "NaN"},
                 {"assay_id": "8", "sample_id": "90471.10", "measurement_value": "two"})
    rows, unfit = read_export(spark, path, "assay_records")
    row, = rows.collect()
    assert rows.columns == names
    assert (row.assay_id, row.sample_id, row.antibiotic, row.measurement_value) == (7, "90471.1000", ' a "b",\nc ', None)
    assert [(r.assay_id, r.measurement_value) for r in unfit.collect()] == [("8", "two")]


def test_missing_columns_are_named(spark, tmp_path):
    with pytest.raises(ValueError, match="sample_id"):
        read_export(spark, write(tmp_path / "assays.csv", ["assay_id"], {"assay_id": "1"}), "assay_records")
