"""Loading files some of whose lines are damaged; the damage is made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from roster_analytics.sources.snapshot_files import load_snapshot_files

SCHEMA = StructType().add("id", "long").add("name", "string").add("score", "integer").add("year", "integer")


def test_damaged_lines_are_set_aside(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name,score\n1,"Ann, ""A""",3\n2,Bo\n3," Cy ",4,x\n4,Di,n/a\n5,"open,6\n6,"",\n7,,99999999999\n')
    (tmp_path / "b.csv").write_text("score,id,name\n8,1,Eé\n")  # another column order
    good, damaged = load_snapshot_files(spark, {2019: str(tmp_path / "a.csv"), 2020: str(tmp_path / "b.csv")}, SCHEMA, str(tmp_path / "out"))
    assert {tuple(r) for r in good.collect()} == {(1, 'Ann, "A"', 3, 2019), (6, "", None, 2019), (1, "Eé", 8, 2020)}
    found = {(r["line"], r["problem"], r["id"]) for r in damaged.collect()}
    assert found == {("2,Bo", "fields", 2), ('3," Cy ",4,x', "fields", 3), ("4,Di,n/a", "value", 4), ('5,"open,6', "fields", 5), ("7,,99999999999", "value", 7)}
    assert {(r["file"].rsplit("/", 1)[-1], r["year"]) for r in damaged.collect()} == {("a.csv", 2019)}


def test_files_without_damage_and_without_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,score\n")
    good, damaged = load_snapshot_files(spark, {2019: str(tmp_path / "a.csv")}, SCHEMA, str(tmp_path / "out"))
    assert good.columns == SCHEMA.names and good.isEmpty() and damaged.isEmpty()


def test_unknown_columns_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,skill\n1,Ann,3\n")
    with pytest.raises(ValueError, match="skill"):
        load_snapshot_files(spark, {2019: str(tmp_path / "a.csv")}, SCHEMA, str(tmp_path / "out"))
