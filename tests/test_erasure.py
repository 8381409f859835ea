"""Erased persons are gone from every stored table, and nothing else has changed."""

import datetime as dt
import os
from collections import Counter

import pytest

from cuadra.plans import erasure
from cuadra.sources import read_table
from tests.tables import write_tables

DAY, AT = dt.date(2025, 3, 1), dt.datetime(2025, 3, 1, 9)


def rows_of(spark, folder):
    return {name: Counter(map(tuple, read_table(spark, folder, name).collect())) for name in ("patient", "debtor", "voucher", "card", "lease")}


def small_tables(spark):
    # made-up persons for the test
    voucher = [(i, 1, p, DAY, "09:00", 5, AT) for i, p in enumerate([1, 1, 2, None, 99])]
    return write_tables(
        spark,
        patient=[(p, "1", "A", "B", None, None, None) for p in (1, 2, 3)], debtor=[(p, "1", "A", "B", None, None) for p in (1, 4)],
        voucher=voucher + voucher[:2], card=[(10, 1, 5, DAY), (11, 4, None, DAY)], lease=[(1, 1, 4, DAY, None), (2, 1, 99, None, None)],
    )


def test_only_the_asked_persons_disappear(spark, tmp_path):
    folder, target = small_tables(spark), str(tmp_path / "kept")
    got = {r[0]: (r[1], r[2]) for r in erasure.person_erasure(spark, folder, [1, 1, None, 99, 12345], target).collect()}
    assert got == {"patient": (2, 1), "debtor": (1, 1), "voucher": (7, 5), "card": (2, 1), "lease": (2, 1)}
    before, after = rows_of(spark, folder), rows_of(spark, target)
    place = {"patient": 0, "debtor": 0, "voucher": 2, "card": 1, "lease": 2}
    for name, rows in before.items():
        at, expected = place[name], Counter()
        for row, n in rows.items():
            if row[at] not in (1, 99):
                expected[row] += n
            elif name not in ("patient", "debtor"):
                expected[(*row[:at], None, *row[at + 1:])] += n
        assert after[name] == expected, name
        assert read_table(spark, target, name).columns == read_table(spark, folder, name).columns
    persons = spark.createDataFrame([(1,), (99,)], "id int")
    assert {r.erased for r in erasure.person_erasure(spark, target, persons).collect()} == {0}
    with pytest.raises(FileExistsError):
        erasure.person_erasure(spark, folder, [1], target)


def test_a_failed_run_leaves_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    folder, target = small_tables(spark), str(tmp_path / "kept")
    whole, seen = erasure.without_persons, []

    def fails_at_the_third_table(*args):
        seen.append(args)
        if len(seen) == 3:
            raise InterruptedError
        return whole(*args)

    monkeypatch.setattr(erasure, "without_persons", fails_at_the_third_table)
    with pytest.raises(InterruptedError):
        erasure.person_erasure(spark, folder, [1], target)
    assert os.listdir(tmp_path) == []
    erasure.person_erasure(spark, folder, [1], target)
    assert rows_of(spark, target) == rows_of(spark, erasure_of_one(spark, folder, tmp_path))


def erasure_of_one(spark, folder, tmp_path):
    erasure.person_erasure(spark, folder, [1], str(tmp_path / "clean"))
    return str(tmp_path / "clean")
