"""Hand-made inputs with known answers, read through the real text readers where
the job starts from raw lines. All rows here are made up for the tests."""

from __future__ import annotations

import os

import pytest

from countwise.plans import friends, heroes, text, weather


def _file(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


FRIENDS = b"0,Ada,30,10\r\n1,Bo,30,15\r\n2,Ada,41,7\r\n3,Cy-Lee,9,0\r\n4,Bo,41,2\r\n"


def test_truncation_toward_zero_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, "a", 5, -7), (2, "a", 5, 0), (3, "b", 6, None), (4, None, None, 25), (5, None, None, 0)],
        "person_id bigint, name string, age int, num_friends int",
    )
    got = {r["age"]: r["avg_friends"] for r in friends.avg_friends_by_age(df).collect()}
    assert got == {5: -3, 6: None, None: 12}


def test_sum_by_key_is_64_bit(spark):
    from countwise.sources.tables import pairs_table

    pairs = pairs_table(spark, [("x", 2147483647), ("y", -2), ("x", 1)])
    got = {r["key"]: r["total"] for r in friends.sum_by_key(pairs).collect()}
    assert got == {"x": 2147483648, "y": -2}


RATINGS = (
    b"1\t10\t5\t109\n2\t10\t3\t108\n1\t20\t4\t107\n3\t30\t3\t106\n1\t30\t1\t105\n"
    b"2\t20\t5\t104\n3\t10\t3\t103\n2\t30\t4\t102\n1\t40\t2\t101\n4\t10\t5\t100\n"
)


MOVIES = b"10|Old title|x\n20|Twin|x\n30|Twin|x\n10|Caf\xe9|x\n40|\njunk\n"


WEATHER = (
    b"ST1,18000101,TMIN,-148,,,E,\nST1,18000102,TMIN,-20\nST1,18000101,TMAX,323\n"
    b"ST2,18000103,TMIN,5\nST2,18000101,TMAX,-7\nST2,18000102,TMAX,-30\n"
    b"ST2,18000105,PRCP,305\nST3,18001130,PRCP,305\nST3,18001201,SNOW,999\n"
    b"ST4,18000229,PRCP,9999\n"
)


def test_wettest_day_empty_input(spark):
    empty = spark.createDataFrame([], "station_id string, obs_date string, element string, obs_value int")
    assert weather.wettest_day(empty).collect() == []


def test_name_lines_rules(spark):
    # Made-up name lines covering each parsing rule.
    rows = [
        (0, '7 ""'),
        (1, "8 no quotes"),
        (2, '9 "A "B" C"'),
        (3, '10 "AB'),
        (4, '\t 11 "padded" '),
        (5, 'x12 "bad id"'),
        (6, '9 "LATER"'),
        (7, ""),
    ]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    got = {r["hero_id"]: r["name"] for r in heroes.parse_hero_names(df).collect()}
    assert got == {9: "A ", 10: "AB", 11: "padded"}
    with pytest.raises(Exception):
        heroes.parse_hero_names(df, on_malformed="error").collect()


def test_most_connected_hero_missing_name(spark):
    links = spark.createDataFrame([(5, [1, 2])], "hero_id bigint, co_heroes array<bigint>")
    names = spark.createDataFrame([(0, '1 "ONE"')], "line_no bigint, line string")
    assert [tuple(r) for r in heroes.most_connected_hero(links, names).collect()] == [(5, None, 2)]
    with pytest.raises(Exception):
        heroes.most_connected_hero(links, names, on_missing="error").collect()
    empty = spark.createDataFrame([], "hero_id bigint, co_heroes array<bigint>")
    assert heroes.most_connected_hero(empty, names).collect() == []


def test_hottest_day_ties_and_negative_values(spark):
    # Made-up observations: negative maxima, a tie, a bad date and another element.
    rows = [
        ("S1", "18000105", "TMAX", -5), ("S1", "18000103", "TMAX", -5), ("S1", "18000104", "TMAX", -9),
        ("S2", "18001231", "TMAX", 120), ("S2", "18000229", "TMAX", 500), ("S2", "18000101", "TMIN", 900),
        ("S3", "18000101", "TMAX", None),
    ]
    df = spark.createDataFrame(rows, "station_id string, obs_date string, element string, obs_value int")
    got = {r[0]: (str(r[1]), r[2]) for r in weather.hottest_day_per_station(df).collect()}
    assert got == {"S1": ("1800-01-05", -0.5), "S2": ("1800-12-31", 12.0)}
