"""Hand-written edge cases of replies, route files and rows without a time."""

from pyspark.sql import functions as F

from transitlake.functions.text import parse_tags, place_name
from transitlake.operators import temporal
from transitlake.plans.positions import forward_segments
from transitlake.sources.routes import parsed_stops


def test_place_name_needs_one_object_with_a_string(spark):
    """Made-up replies, some deliberately malformed."""
    bodies = ['{"display_name": "a"}', '\n {"display_name": "a"} ', '{"display_name": 5}', '{"display_name":"a"} x', '{"display_name": null}', "[1]", None, '{"display_name":"a"}{}', '{"display_name":"a"},{}', '{"display_name":"a"}],[']
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, body string").select("id", place_name(F.lit(200), F.col("body")).alias("name")).collect()
    assert [r.name for r in sorted(rows)] == ["a", "a"] + ["Unknown location"] * 8


def test_route_body_is_one_array(spark):
    """Made-up bodies, some deliberately malformed."""
    bodies = ['[{"stopName": "a"}]', '\n[{"stopName": "a"}]\n', '[{"stopName": "a"}] xx', '{"stopName": "a"}', '[{"stopName": "a"}] []', '[{"stopName": "a"}] x]']
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, body string").select("id", parsed_stops("body").isNotNull().alias("ok")).collect()
    assert [r.ok for r in sorted(rows)] == [True, True, False, False, False, False]


def test_tags_are_one_object_with_a_string(spark):
    """Made-up tags in both forms, some deliberately malformed."""
    tags = {
        "{'name': 'a'}": "a", '{"name": "a"}': "a", """{'name': "it's"}""": "it's", r"{'name': 'it\'s'}": "it's", r"{'name': 'a\xa0b'}": "a\u00a0b", '{"name": "\\u00e9", "x": 1}': "\u00e9",
        "{'name': 'a'} x": None, '{"name": 5}': None, "{'name': 5}": None, "{'name': None}": None, '{"name": "a"}{}': None, "a": None, "": None, "['name']": None,
    }
    rows = spark.createDataFrame(list(enumerate(tags)), "id int, tags string").select("id", parse_tags("tags").alias("name")).collect()
    assert [r.name for r in sorted(rows)] == list(tags.values())


def test_rows_without_a_time_match_no_reading(spark):
    left = spark.sql("SELECT 1 AS cell, 1 AS id, timestamp '2025-10-01 00:10:00' AS ts UNION ALL SELECT 1, 2, NULL")
    right = spark.sql("SELECT 1 AS cell, timestamp '2025-10-01 00:00:00' AS at, 7.0D AS value")
    for join in (temporal.nearest_join, temporal.asof_join):
        rows = join(left, right, ["cell"], "ts", "at", ["value"]).collect()
        assert {r.id for r in rows if r.match is not None} == {1}


def test_a_route_that_goes_back_past_a_stop_without_a_time_is_rejected(spark):
    """Stop times 0, 100, none, 50, 150: neighbours alone never decrease."""
    times = {"a": [0, 100, None, 50, 150], "b": [0, 100, None, 100, 150]}
    rows = [(r, k, t[k], t[k + 1]) for r, t in times.items() for k in range(4)]
    segs = spark.createDataFrame(rows, "route_id string, seg int, t1_us long, t2_us long")
    assert {r.route_id for r in forward_segments(segs).collect()} == {"b"}
