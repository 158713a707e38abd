"""Helpers for writing small datasets that cover input edge cases.

All edge-case values here, including the malformed lines and truncated files, are synthetic.
"""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Key and non-nullable columns of each table, which are excluded from random corruption.
PROTECTED_COLUMNS = {
    "taxi_trips": ["trip_id", "received_at"],
    "green_trips": [],
    "weather_readings": ["station_id", "observed_at", "received_at"],
    "wine_samples": ["sample_id", "colour"],
    "housing_blocks": ["block_id"],
    "player_stats": ["row_id"],
    "news_articles": ["article_id"],
    "flower_images": ["file_path", "modified_at"],
    "upload_lines": ["file_path", "line_no", "line_text", "modified_at"],
    "tracking_runs": ["run_id", "experiment_id", "start_time", "status"],
    "registry_events": [
        "event_id",
        "model_name",
        "model_version",
        "stage",
        "changed_at",
    ],
    "prediction_log": "example_id model_name model_version task split_name scored_at".split(),
    "customer": ["c_custkey"],
    "documents": ["doc_id"],
    "labels": ["doc_id"],
}
TABLES_ALLOWING_DUPLICATES = {
    "taxi_trips",
    "green_trips",
    "weather_readings",
    "registry_events",
    "prediction_log",
}
CORRUPTION_RATE = 0.08
FILES_PER_TABLE = 3

EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -3.5, 1e4],
    pa.int32(): [None, 0, -1, 2**31 - 1],
    pa.int64(): [None, 0, -1, 2**62],
    pa.string(): [
        None,
        "",
        " ",
        "NaN",
        "-0",
        " .5 ",
        "1e999",
        "12d",
        "a'b\\c",
        'x"y',
        "Žą😀 É\n",
    ],
    pa.binary(): [b"", b"BM", b"BM" + bytes(52), b"\xff" * 200],
    pa.timestamp("us"): [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2016, 1, 31),
        datetime(2016, 1, 31, 23, 59, 59, 999999),
        datetime(2016, 2, 1),
        datetime(2016, 3, 13, 2, 30),
        datetime(2015, 2, 28),
        datetime(2041, 7, 1, 0, 15),
    ],
}
EDGE_CASE_FILES = {
    "datasets/diamonds/odd.csv": [
        'price,"color",color,""',
        ' 12 ,"E ""x"", y",F,1',
        '2147483648,"",F,+2',
        '1,"E"x,F,3',
        '1,"E,F,4',
        "",
        ",,,",
        "1,E,F",
    ],
    "datasets/diamonds/bad_header.csv": ['price,"color', "1,E"],
    "datasets/diamonds/only_header.csv": ["price,color"],
    "uploads/players/odd.csv": [
        ",2P,2p,file_path,a.b,2P",
        '1, 3.2 ,"",NA,"Ž,""",x',
        "1,2",
    ],
    "uploads/wine/odd/winequality_red.csv": [
        "pH;Alcohol;quality",
        "9,4;1e999;7.0",
        '.5;"1e1"; 7',
    ],
    "uploads/wine/odd/winequality_white.csv": ["", "1"],
    "no_folder.csv": ["n", "99999999999999999999", "1"],
}
EDGE_CASE_VERSIONS = ["", "03", " 4", "1e2", "1234567890", "٣"]


def _corrupt_row(
    row: dict, schema: pa.Schema, protected_columns: list[str], rng: random.Random
) -> None:
    for field in schema:
        if field.name not in protected_columns and rng.random() < CORRUPTION_RATE:
            row[field.name] = rng.choice(EDGE_CASE_VALUES.get(field.type, [None, []]))


def _make_edge_case_rows(name: str, table: pa.Table) -> list[dict]:
    rng, rows = random.Random(name), table.to_pylist()
    for row in rows[1:]:
        _corrupt_row(row, table.schema, PROTECTED_COLUMNS[name], rng)
    if name in ("taxi_trips", "registry_events"):
        key = PROTECTED_COLUMNS[name][0]
        rows_by_key = {row[key]: row for row in rows}
        rows = [rows_by_key[row[key]] for row in rows]
    if name == "registry_events":
        rows += [
            {**rows[0], "event_id": 10**9 + i, "model_version": version}
            for i, version in enumerate(EDGE_CASE_VERSIONS)
        ]
    if name == "upload_lines":
        rows += [
            {**rows[0], "file_path": path, "line_no": 7 + 3 * i, "line_text": line}
            for path, lines in EDGE_CASE_FILES.items()
            for i, line in enumerate(lines)
        ]
    if name in TABLES_ALLOWING_DUPLICATES:
        rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def write_tables(folder: Path, **tables: pa.Table) -> str:
    """Write each table under `folder` as multiple Parquet part files."""
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        rows_per_file = math.ceil(table.num_rows / FILES_PER_TABLE)
        for part in range(FILES_PER_TABLE):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(
                table.slice(min(part * rows_per_file, table.num_rows), rows_per_file),
                path,
            )
    return str(folder)


def _read_tables(data_dir: str) -> dict[str, pa.Table]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet") for name in PROTECTED_COLUMNS
    }


def write_edge_case_tables(data_dir: str, folder: Path) -> str:
    """Copy a dataset, injecting edge-case values and skew (one row fills a third of some tables)."""
    edge_case_tables = {
        name: pa.Table.from_pylist(_make_edge_case_rows(name, table), table.schema)
        for name, table in _read_tables(data_dir).items()
    }
    return write_tables(folder, **edge_case_tables)


def write_small_tables(data_dir: str, folder: Path, rows: int) -> str:
    """Copy a dataset, keeping only the first `rows` rows of each table."""
    small_tables = {
        name: table.slice(0, rows) for name, table in _read_tables(data_dir).items()
    }
    return write_tables(folder, **small_tables)
