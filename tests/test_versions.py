"""Changes between plan versions, and the history as known on each landing day, against plain loops over made-up records."""

import datetime as dt
import json
import random

import pytest

from currant import jobs
from currant.plans import history, known_history, staging
from currant.sources.store import Warehouse
from tests.intake import frame, js, ts

START = ts("2024-01-01 03:00:00")


def record(day, id, programs, fields=None, late=0, position=0):
    return {"fetch_ts": START + dt.timedelta(days=day), "received_ts": START + dt.timedelta(days=day + late), "page": 1, "position": position, "id": id,
            staging.WP: programs if programs is None or isinstance(programs, str) else js(programs), staging.AP: None if fields is None else js(fields)}


def test_edits_of_elements(spark):
    first = [{"id": 1, "title": "A", "status": None, "n": 5, "tags": [1, {"b": 1, "a": 2}]}, {"id": "2", "title": "B"}, {"title": "no id"}]
    landed = frame(spark, "plan_fetches", [
        record(0, 7, first, [{"ap_isu_id": 4, "year": 2023}]),
        record(1, 7, '[{"title":"B","id":2},{"tags":[1,{"a":2,"b":1}],"n":"5","id":"1","title":"A","new":null}]', [{"ap_isu_id": "4", "year": "2023"}]),  # alike
        record(2, 7, [{"id": 1, "title": "old"}, {"id": 1, "title": "A2", "status": "5.0", "tags": {"x": None}}, {"id": 3}], []),
        record(3, 7, None, []), record(4, 7, [{"id": 1, "title": "A2"}], []), record(0, 8, first)])
    day = lambda n: START + dt.timedelta(days=n)
    expected = {
        (7, day(2), "program", 1, "edited", "title", "A", "A2"), (7, day(2), "program", 1, "edited", "status", None, "5.0"), (7, day(2), "program", 1, "edited", "n", "5", None),
        (7, day(2), "program", 1, "edited", "tags", '[1,{"a":2,"b":1}]', '{"x":null}'), (7, day(2), "program", 2, "removed", None, None, None),
        (7, day(2), "program", 3, "added", None, None, None), (7, day(2), "field", 4, "removed", None, None, None),
        (7, day(3), "program", 1, "removed", None, None, None), (7, day(3), "program", 3, "removed", None, None, None), (7, day(4), "program", 1, "added", None, None, None)}
    found = history.plan_version_changes(landed).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert history.plan_version_changes(landed.limit(0)).count() == 0


def rows_known(records):
    """The history on each landing day by its own full build, and then each row's unbroken series of days."""
    days = sorted({r["received_ts"].date() for r in records})
    known = []
    for day in days:
        rows = set()
        for id in {r["id"] for r in records}:
            seen = sorted({(r["fetch_ts"], r["position"], r[staging.WP]) for r in records if r["id"] == id and r["received_ts"].date() <= day})
            starts = [s for i, s in enumerate(seen) if i == 0 or seen[i - 1][2] != s[2]]
            rows |= {(id, s[2], s[0], starts[i + 1][0] if i + 1 < len(starts) else None) for i, s in enumerate(starts)}
        known.append(rows)
    found = []
    for row in set().union(*known):
        inside = [row in rows for rows in known]
        for i, here in enumerate(inside):
            if here and not (i and inside[i - 1]):
                end = next((j for j in range(i, len(days)) if not inside[j]), None)
                found.append((*row, days[i], None if end is None else days[end]))
    return found


@pytest.mark.parametrize("landings", [[99], [2, 5, 99], list(range(12))])
def test_known_history_does_not_depend_on_how_it_was_extended(spark, tmp_path, landings):
    draw = random.Random(3)
    records = [record(draw.randint(0, 6), draw.randint(1, 5), draw.choice(['[{"id":1}]', '[{"id":2}]', "[]"]), late=draw.choice([0, 0, 0, 1, 4]), position=p) for p in range(60)]
    records += records[:9]  # landed twice
    records += [dict(r, received_ts=r["received_ts"] + dt.timedelta(days=2)) for r in records[10:14]]  # and again days later
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    for last in landings:
        landed = [r for r in records if (r["received_ts"] - START).days <= last]
        for _ in range(2):  # a repeated run changes nothing
            known_history.extend_known_history(frame(spark, "plan_fetches", landed), warehouse)
    found = [(r.id, r[staging.WP], *r[3:]) for r in known_history.known_history(warehouse).collect()]
    order = lambda r: tuple(map(str, r))
    assert sorted(found, key=order) == sorted(rows_known(records), key=order)


def test_known_history_survives_a_stop(spark, tmp_path, monkeypatch):
    records = [record(0, 1, "[]"), record(1, 1, '[{"id":1}]'), record(0, 1, '[{"id":2}]', late=2, position=1)]
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    known_history.extend_known_history(frame(spark, "plan_fetches", records[:1]), warehouse)
    append = warehouse.append

    def stopping(name, df, run_id=None):
        if name == known_history.EVENTS:
            raise RuntimeError("stopped")
        return append(name, df, run_id)

    monkeypatch.setattr(warehouse, "append", stopping)
    with pytest.raises(RuntimeError):
        known_history.extend_known_history(frame(spark, "plan_fetches", records), warehouse)
    monkeypatch.undo()
    known_history.extend_known_history(frame(spark, "plan_fetches", records), warehouse)
    found = [(r.id, r[staging.WP], *r[3:]) for r in known_history.known_history(warehouse).collect()]
    assert sorted(map(str, found)) == sorted(map(str, rows_known(records)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_still_known_are_the_version_history(spark, data_dir, folder):
    known = jobs.plan_history_as_known(spark, f"{data_dir}/{folder}").where("known_to is null").drop("known_from", "known_to")
    current = jobs.plan_version_history(spark, f"{data_dir}/{folder}").drop("is_current")
    assert known.exceptAll(current).count() == current.exceptAll(known).count() == 0 < current.count()
