"""Large CSV files are cut into ranges; their records must not depend on where."""

from __future__ import annotations

import random
import re

import pytest
from marquee.sources.csv_files import read_csv_records


@pytest.fixture
def ranges_of(spark):
    """Sets the most bytes of a file that one task reads."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    yield lambda size: [spark.conf.set(name, size) for name in names]
    for name, value in before.items():
        spark.conf.set(name, value)


def plain_records(text: str) -> list[str]:
    """The records of a text, character by character."""
    records, record, inside = [], "", False
    for char in text.removesuffix("\n"):
        inside ^= char == '"'
        if char == "\n" and not inside:
            records.append(record)
            record = ""
        else:
            record += char
    return [r for r in (r.removesuffix("\r") for r in [*records, record]) if r]


def found(spark, folder) -> dict[str, list[tuple[int, str]]]:
    files = {}
    for row in read_csv_records(spark, str(folder)).collect():
        files.setdefault(re.search(r"[^/]+$", row["source_name"])[0], []).append((row["record_number"], row["line"]))
    return {name: sorted(rows) for name, rows in files.items()}


@pytest.mark.parametrize("size", [60, 1 << 27])
def test_records_do_not_depend_on_the_ranges(spark, tmp_path, ranges_of, size):
    draw = random.Random(5)  # made-up texts, dense in quotes and line breaks
    pieces = ["a", "é", ",", '"', '""', "\n", "\n", "\r\n", "\n\n", "word", '"x\ny"']
    texts = {f"{i}.csv": "".join(draw.choices(pieces, k=draw.choice([5, 60, 160]))) for i in range(6)}
    texts |= {"open.csv": 'a\n"b\n\nc\nd', "blank.csv": "\n\r\n\n", "empty.csv": "", "quoted.csv": '"\n\n\n"\nlast'}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    ranges_of(size)
    expected = {name: list(enumerate(plain_records(text), 1)) for name, text in texts.items()}
    assert found(spark, tmp_path) == {name: rows for name, rows in expected.items() if rows}
