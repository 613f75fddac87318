"""Opening hours, home blocks and earlier counts on rows that the given tables lack."""

import json

from footfall.functions.parse import parse_json_object
from footfall.plans import history, stores
from footfall.plans.opening_hours import open_week_hours
from footfall.sources.tables import PLACES_SCHEMA, WEEKLY_PATTERNS_SCHEMA


def test_open_hours_of_the_week(spark):
    def day(number, *hours):
        return {number * 24 + h for h in hours}

    cases = {
        '{}': set(), '{"Mon": []}': set(),
        '{"Mon": [["9:30", "11:01"]]}': day(0, 9, 10, 11),
        '{"Tue": [["08:00", "9:00"], ["23:00", "24:00"]]}': day(1, 8, 23),
        '{"Sun": [["22:00", "1:30"]]}': day(6, 22, 23) | {0, 1},
        '{"Wed": [["5:00", "5:00"]]}': set(range(53, 77)),
        '{"Sun": [["24:00", "2:00"]]}': {0, 1},
        ' {"Mon": [["1:00", "2:00"]], "Mon": [["3:00", "4:00"]]}\n': {1, 3},
        '{"Sat": [["0:00", "24:00"]]}': day(5, *range(24)),
    }
    bad = [None, "", "null", "[]", '{"Mon": null}', '{"Mon": "9:00"}', '{"Mon": [["9:00"]]}', '{"Mon": [["9:00", null]]}',
           '{"Mon": [null]}', '{"mon": []}', '{"Mon": [["9:00", "25:00"]]}', '{"Mon": [["24:01", "3:00"]]}', '{"Mon": [[9, 17]]}',
           '{"Mon": [["9:00", "17:00", "18:00"]]}', '{"Mon": []} x', '{"Mon": []}, {"Tue": []}', "{'Mon': []}", '{"Mon": [],}']
    rows = spark.createDataFrame([(t,) for t in [*cases, *bad]], "t string").select("t", open_week_hours("t").alias("h")).collect()
    assert [set(r.h) if r.h is not None else None for r in rows] == [*cases.values(), *[None] * len(bad)]


def test_json_objects_of_whole_numbers(spark):
    good = ['{}', '{"a": 1, "a": 2}', '{"a}": -3}']
    bad = ['{"a": 1.5}', '{"a": "1"}', '{"a": null}', '{"a": true}', '{"a": 1', '{"a": 1}{"b": 2}', "7", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(parse_json_object("t", "bigint").alias("m"))
    entries = rows.selectExpr("map_entries(m) AS e").collect()
    assert [[tuple(x) for x in r.e] if r.e is not None else None for r in entries] == [[], [("a", 1), ("a", 2)], [("a}", -3)], *[None] * len(bad)]


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_trade_areas_with_equal_repeated_and_empty_blocks(spark):
    blocks = {"even": ['{"a":1,"b":1,"c":1,"d":1}'], "twice": ['{"a":1,"a":2}', '{"b":3,"c":0}', '{"b":-1,"a":50}'],
              "large": [json.dumps({"big": 4_000_001, **{f"b{i}": 4_000_000 for i in range(3)}})], "none": ["{}", '{"a":0}', "x", None]}
    places = table(spark, PLACES_SCHEMA, [{"place_id": p, "record_no": i, "industry_code": "445110"} for i, p in enumerate(blocks)])
    patterns = table(spark, WEEKLY_PATTERNS_SCHEMA, [{"place_id": p, "visitor_home_blocks": t} for p, texts in blocks.items() for t in texts])
    got = {tuple(r) for r in stores.store_trade_areas(places, patterns).collect()}
    assert got == {("even", 4, 4, 2), ("twice", 2, 6, 1), ("large", 4, 16_000_001, 2)}


def test_a_restatement_counts_from_its_delivery_on(spark):
    import datetime as dt

    def week(place, start, visits, delivered):
        at = dt.datetime.fromisoformat(delivered).replace(tzinfo=dt.timezone.utc)
        end = (dt.date.fromisoformat(start) + dt.timedelta(7)).isoformat()
        return {"place_id": place, "range_start": f"{start}T00:00:00Z", "range_end": f"{end}T00:00:00Z",
                "visits_by_day": visits, "feed_file": "f", "delivered_at": at}

    places = table(spark, PLACES_SCHEMA, [{"place_id": p, "record_no": i, "industry_code": "722410"} for i, p in enumerate("ab")])
    rows = [week("a", "2019-01-28", "[1,1,1,1,10,10,10]", "2019-02-28T23:59:59"), week("b", "2019-02-04", "[5]", "2019-03-01T00:00:00"),
            week("a", "2019-01-28", "[2]", "2019-05-03T00:00:00"), week("unlisted", "2019-01-28", "[9]", "2019-06-01T00:00:00")]
    got = history.monthly_visits_as_known(places, table(spark, WEEKLY_PATTERNS_SCHEMA, rows)).collect()
    january, february = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    assert {(r.as_of.month, r.month, r.visits, r.places) for r in got} == {
        (2, january, 4, 1), (2, february, 30, 1), (3, january, 4, 1), (3, february, 35, 2),
        (5, january, 2, 1), (5, february, 5, 1), (6, january, 2, 1), (6, february, 5, 1)}
    empty = history.monthly_visits_as_known(places, table(spark, WEEKLY_PATTERNS_SCHEMA, []))
    assert empty.count() == 0
