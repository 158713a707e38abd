"""Tests for parsing synthetic delimited files with differing headers and malformed lines."""

import csv
import io
import random

import pytest

from millrace.sources.delimited import (
    DelimitedFiles,
    Field,
    explode_fields,
    to_text_table,
)
from tests.support import assert_rows

FILES = {
    "a.csv": [
        '"",name,price',
        '1,"x, ""y""", 12 ',
        "",
        '2,"",NA',
        "3,short",
        '4,"open,5',
        '5,a"b,6',
    ],
    "b.csv": ["price,Name,price", "7.5,z,9", "7.5,z,9"],
    "bad_header.csv": ['name,"price', "x,1"],
    "only_header.csv": ["price,unused"],
}
FIELDS = {
    "no": Field("", "int"),
    "name": Field("name"),
    "price": Field("price", "double"),
}
RECORDS = [
    ("a.csv", 12, 1, 'x, "y"', 12.0),
    ("a.csv", 16, 2, None, None),
    ("b.csv", 12, None, None, 7.5),
    ("b.csv", 14, None, None, 7.5),
]
MALFORMED_RECORDS = [
    ("a.csv", 18, "field_count", "3,short"),
    ("a.csv", 20, "bad_quotes", '4,"open,5'),
    ("a.csv", 22, "bad_quotes", '5,a"b,6'),
    ("bad_header.csv", 12, "bad_header", "x,1"),
]


@pytest.fixture(scope="module")
def opened(frame):
    """Return a DelimitedFiles factory that uses reversed rows and non-consecutive line numbers."""

    def open_files(files: dict[str, list[str]], separator: str = ",") -> DelimitedFiles:
        rows = [
            (path, 10 + 2 * i, line)
            for path in files
            for i, line in enumerate(files[path])
        ]
        lines = frame("file_path string, line_no bigint, line_text string", rows[::-1])
        return DelimitedFiles(lines, separator)

    return open_files


def test_columns_are_resolved_per_file_header(opened, as_if_large):
    files = opened(FILES)
    assert_rows(files.records(FIELDS), RECORDS)
    assert_rows(files.damaged_lines(), MALFORMED_RECORDS)


def test_load_stores_valid_and_malformed_records_separately(spark, opened, tmp_path):
    loaded = opened(FILES).load(FIELDS, str(tmp_path / "table"))
    assert_rows(loaded.records, RECORDS)
    assert_rows(loaded.damaged_lines, MALFORMED_RECORDS)
    assert_rows(
        spark.read.parquet(loaded.records_path).select(loaded.records.columns), RECORDS
    )


@pytest.mark.parametrize("separator", [",", "|"])
def test_arbitrary_fields_round_trip(opened, tmp_path, separator):
    rng, buffer = random.Random(3), io.StringIO()
    records = [
        ["".join(rng.choices('a ,|;"\\é😀', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['"' * 50_000, "x," * 50_000, "", "end"])
    csv.writer(buffer, delimiter=separator).writerows([list("abcd"), *records])
    files = opened({"file": buffer.getvalue().splitlines()}, separator)
    cells = explode_fields(files.load_text(str(tmp_path / "table")).records)
    actual = [row.cell for row in cells.orderBy("line_no", "column_no").collect()]
    assert actual == [field or None for record in records for field in record]


def test_text_table_has_one_column_per_header_name(opened, tmp_path):
    files = opened(FILES)
    table = to_text_table(
        files.load_text(str(tmp_path / "table")).records, files.columns()
    )
    assert table.columns == [
        "file_path",
        "line_no",
        "_c0",
        "price",
        "Name",
        "name_",
        "unused",
    ]
    assert_rows(
        table.where("line_no = 12").drop("line_no", "unused"),
        [("a.csv", "1", " 12 ", None, 'x, "y"'), ("b.csv", None, "7.5", "z", None)],
    )


def test_infers_narrowest_type_that_fits_all_values(opened):
    lines = [
        "i,l,d,s,none",
        '1,1," 1 ",1,',
        "-2,3000000000,1e3,NaN,",
        ",,,,",
        "x,damaged",
    ]
    assert_rows(
        opened({"file": lines}).column_types().drop("file_path", "column_no"),
        [("i", 2, "int"), ("l", 2, "bigint"), ("d", 2, "double"), ("s", 2, "string")]
        + [("none", 0, "string")],
    )


def test_infers_schema_across_all_files(opened):
    files = opened({"a": [",x,,y", "1,2,three,"], "b": ["x,z", "2.5,4"], "c": ["z"]})
    records = files.records(files.infer_fields()).drop("file_path", "line_no")
    assert (
        records.schema.simpleString()
        == "struct<_c0:int,x:double,z:int,_c2:string,y:string>"
    )
    assert_rows(records, [(1, 2.0, None, "three", None), (None, 2.5, 4, None, None)])


@pytest.mark.parametrize("separator", ["", ";;", '"'])
def test_rejects_invalid_separators(opened, separator):
    with pytest.raises(ValueError, match="separator"):
        opened(FILES, separator)
