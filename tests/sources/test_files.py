"""Tests for reading files from disk into DataFrames with one row per file or per line."""

import os
from datetime import datetime

import pytest

from millrace.plans.scopes import session_options
from millrace.sources import files
from tests.support import assert_rows

LONG_FILE = [f"line {line_no} é" * (line_no % 3) for line_no in range(1, 3000)]
MODIFIED_AT = datetime(2016, 3, 13, 2, 30)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("files")
    for name, lines in {
        "deep/er/long.txt": LONG_FILE,
        "deeper/short.md": ["only"],
    }.items():
        (root / name).parent.mkdir(parents=True)
        (root / name).write_text(
            "".join(line + "\n" for line in lines), encoding="utf-8"
        )
        os.utime(root / name, (0, (MODIFIED_AT - datetime(1970, 1, 1)).total_seconds()))
    return root


@pytest.fixture(scope="module")
def lines(spark, folder):
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        return files.read_lines(spark, str(folder))


def test_lines_are_numbered_across_file_splits(lines):
    expected = [("long.txt", *line) for line in enumerate(LONG_FILE, 1)] + [
        ("short.md", 1, "only")
    ]
    assert_rows(
        lines.select(files.file_name("file_path"), "line_no", "line_text"), expected
    )


def test_list_files_recurses_only_within_given_folder(folder, lines):
    actual = files.list_files(lines, f"file:{folder}/deep").drop("file_path")
    size = (folder / "deep/er/long.txt").stat().st_size
    assert_rows(
        actual,
        [(f"file:{folder}/deep/er/", "long.txt", len(LONG_FILE), size, MODIFIED_AT)],
    )


def test_read_binary_files_filters_by_glob(spark, folder):
    actual = files.read_binary_files(spark, str(folder), "*.md")
    assert_rows(actual.drop("file_path"), [(MODIFIED_AT, 5, b"only\n")])


def test_get_first_lines_handles_line_number_gaps(frame):
    line_nos = {"dense": range(1, 50), "gaps": [900, -5, 10**12, 7], "short": [3]}
    rows = [(path, line_no, "") for path in line_nos for line_no in line_nos[path]]
    actual = files.get_first_lines(
        frame("file_path string, line_no bigint, line_text string", rows), 3
    )
    assert_rows(
        actual.drop("line_text"),
        [
            (path, *line)
            for path in line_nos
            for line in enumerate(sorted(line_nos[path])[:3], 1)
        ],
    )


def test_extracts_path_components(frame):
    expected = [
        ("a/Žé/c.bmp", "a/Žé/", "Žé", "c.bmp"),
        ("b/c", "b/", "b", "c"),
        ("/c", "/", "", "c"),
        ("c", "", None, "c"),
    ]
    parts = (
        extract("path")
        for extract in (files.folder_of, files.folder_name, files.file_name)
    )
    paths = frame("path string", [row[:1] for row in expected])
    assert_rows(paths.select("path", *parts), expected)
