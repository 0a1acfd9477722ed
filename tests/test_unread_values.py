"""Unread values against a plain count."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest

from sitescout.plans import quality

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def is_date(text: str) -> bool:
    for pattern, form in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%m/%d/%Y")):
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return bool(dt.datetime.strptime(text, form))
            except ValueError:
                return False
    return False


def is_read(column: str, text: str) -> bool:
    if column in ("capacity", "naics"):
        return bool(re.search("[0-9]", text))
    return is_date(text) if column.endswith("_date") else bool(NUMBER.fullmatch(text))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_tables(spark, data_root, folder):
    path, expected = os.path.join(data_root, folder), {}
    for name, columns in quality.READABLE.items():
        rows = spark.read.parquet(f"{path}/{name}.parquet").select(*columns).collect()
        for column in columns:
            texts = [t for r in rows if (t := (r[column] or "").strip())]
            for text, n in Counter(t for t in texts if not is_read(column, t)).items():
                expected[name, column, text] = (n, n / len(texts))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in quality.unread_values(spark, path).collect()}
    assert got == expected and len(got) > 5


def test_absent_tables(spark, tmp_path):
    assert quality.unread_values(spark, str(tmp_path)).collect() == []
