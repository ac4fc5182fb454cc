from cohortlab.operators.joins import attach_first_known, sliced_join


def test_first_known_attribute_or_default(spark):
    """The first row of profile 1 has no platform, profile 2 has none at all, profile 3 is not in the source."""
    rows = [(1, 5, None, 7), (1, 6, "ios", None), (1, 7, "web", 9), (1, None, "app", 1), (2, 1, None, 4), (None, 1, "web", 3)]
    source = spark.createDataFrame(rows, "profile_id int, at int, platform string, transfers int")
    profiles = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "profile_id int, note string")
    found = attach_first_known(profiles, source, ["profile_id"], ["at"], {"platform": "unknown", "transfers": 0})
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
        (1, "a", "ios", 7), (1, "a", "ios", 7), (2, "b", "unknown", 4), (3, "c", "unknown", 0), (None, "d", "unknown", 0),
    ]


def test_sliced_join_never_broadcasts_the_repeated_side(spark, capsys):
    rows = spark.range(100).selectExpr("id % 3 as k", "id as v")
    single = spark.createDataFrame([(0, "a"), (1, "b"), (None, "c")], "k long, name string")
    joined = sliced_join(rows, single, "k", "v")
    assert sorted(map(tuple, joined.collect())) == sorted((v % 3, v, "ab"[v % 3]) for v in range(100) if v % 3 < 2)
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
