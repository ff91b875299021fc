"""Marts specified by their key: any split of the dates gives the same history, and past dates can be replaced."""

import datetime as dt
import random

import pytest

from martforge.operators import quality
from martforge.operators.versioned import VersionedTable
from martforge.plans.keyed import KeyedMart

SCHEMA = "a int, b string, v double, w string, load_date date"


def day(n):
    return dt.date(2026, 9, n)


@pytest.fixture(scope="module")
def staged():
    r = random.Random(2)
    keys = [(a, b) for a in range(6) for b in "xy"]
    values = [1.0, 2.0, None, float("nan")]
    return [(*k, r.choice(values), r.choice(["p", None]), day(d)) for d in range(1, 8) for k in keys if r.random() < 0.6]


def plain(rows):
    """Versions by going through each key's dates in order."""
    out, keys = [], sorted({r[:2] for r in rows})
    for k in keys:
        mine = sorted((r[4], str(r[2:4])) for r in rows if r[:2] == k)
        starts = [m for i, m in enumerate(mine) if not i or m[1] != mine[i - 1][1]]
        out += [(k, v, d, starts[i + 1][0] if i + 1 < len(starts) else None) for i, (d, v) in enumerate(starts)]
    return sorted(out, key=str)


def history(mart):
    return sorted((((r.a, r.b), str((r.v, r.w)), r.valid_from, r.valid_to) for r in mart.history().collect()), key=str)


def target(mart):
    return sorted((((r.a, r.b), str((r.v, r.w)), r.load_date, None) for r in mart.target().collect()), key=str)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("split", [[range(1, 8)], [range(1, 4), range(4, 8)], [range(1, 3), [3], [4], range(5, 8), [7]]])
def test_any_split_of_the_dates_gives_one_history(spark, staged, split):
    mart = KeyedMart(spark, f"split{len(split)}", ["a", "b"], prefix="kt")
    for days in split:
        assert mart.load(frame(spark, [r for r in staged if r[4].day in days])) == {}
    assert history(mart) == plain(staged)
    assert target(mart) == [v for v in plain(staged) if v[3] is None]


def test_a_past_date_is_replaced(spark, staged):
    mart = KeyedMart(spark, "past", ["a", "b"], prefix="kt")
    mart.load(frame(spark, staged))
    corrected = [(*r[:2], 9.0, "new", r[4]) for i, r in enumerate(r for r in staged if r[4] == day(3)) if i % 2]
    corrected.append((99, "only now", 1.0, None, day(3)))
    with pytest.raises(ValueError, match="before the history's latest"):
        mart.load(frame(spark, corrected))
    every = [r for r in staged if r[4] != day(3)]
    for _ in range(2):
        mart.load(frame(spark, corrected), correct=True)
        assert history(mart) == plain(every + corrected)
    mart.load(frame(spark, []), [day(3)], correct=True)
    assert history(mart) == plain(every)
    mart.load(frame(spark, []), [day(7)])
    assert history(mart) == plain([r for r in every if r[4] != day(7)])


def test_bad_keys_and_failing_dates_change_nothing(spark, staged):
    limit = quality.numeric("v", max=50.0, critical=True)
    mart = KeyedMart(spark, "gates", ["a", "b"], rules={"stg": [limit], "inc": [quality.null_keys(["w"], critical=True)], "dm": [limit]}, prefix="kt")
    good = [(*r[:3], "w", r[4]) for r in staged if r[4].day in (1, 4)]
    wrong = [(1, "x", 99.0, "w", day(2)), (1, "x", 3.0, None, day(3)), (2, "x", 4.0, "w", day(3))]
    assert mart.load(frame(spark, good + wrong)) == {day(2): "stage_check_stg", day(3): "stage_check_inc"}
    assert history(mart) == plain(good)
    for bad in ([(1, None, 1.0, "w", day(5))], [(1, "x", 1.0, "w", day(5))] * 2):
        with pytest.raises(ValueError, match="NULL or repeated key"):
            mart.load(frame(spark, bad))
    assert history(mart) == plain(good)
    stages = {(r.load_date, r.stage): r.status for r in mart.log.frame().collect()}
    assert stages[day(2), "stage_check_stg"] == stages[day(3), "stage_check_inc"] == "STOPPED"
    assert stages[day(4), "final_check"] == "SUCCESS" and (day(2), "stage_MTP") not in stages


@pytest.mark.parametrize("step", [1, 2, 3, 4])
def test_a_load_that_dies_is_finished_by_the_next(spark, staged, monkeypatch, step):
    mart = KeyedMart(spark, f"dies{step}", ["a", "b"], prefix="kt")
    first, second = ([r for r in staged if r[4].day in days] for days in (range(1, 4), range(4, 8)))
    mart.load(frame(spark, first))
    calls, show = [], VersionedTable.show

    def dying(*args):
        calls.append(args)
        if len(calls) == step:
            raise KeyboardInterrupt
        show(*args)

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "show", dying)
        if step < 4:
            with pytest.raises(KeyboardInterrupt):
                mart.load(frame(spark, second))
    assert history(mart) in (plain(first), plain(staged))
    mart.load(frame(spark, second))
    assert history(mart) == plain(staged)
