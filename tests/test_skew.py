"""The salted left join equals the plain left join (rows made up for the test)."""

from cohortkit.operators.skew import salted_left_join


def test_salted_left_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [(1, "a"), (1, "a2"), (2, "b"), (3, "c"), (4, "d")], "student_id bigint, tag string"
    )
    right_rows = [(1, "hot")] * 40 + [(1, f"hot{i}") for i in range(30)] + [(2, "x"), (2, "y"), (4, "z")]
    right = spark.createDataFrame(right_rows, "student_id bigint, value string").repartition(3)
    salted = salted_left_join(left, right, "student_id", hot_rows=10, salts=7)
    plain = left.join(right, "student_id", "left")
    assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=str) == sorted(
        map(tuple, plain.collect()), key=str
    )
    assert salted.count() == 2 * 70 + 2 + 1 + 1


def test_dealing_ignores_input_order_and_spreads_copies(spark):
    from collections import Counter

    from cohortkit.operators.skew import deal

    rows = [(1, "copy")] * 50 + [(1, f"v{i}") for i in range(20)]
    forward = spark.createDataFrame(rows, "student_id bigint, value string").coalesce(1)
    backward = spark.createDataFrame(rows[::-1], "student_id bigint, value string").coalesce(1)
    dealt = [Counter(map(tuple, deal(df, 8).collect())) for df in (forward, backward)]
    assert dealt[0] == dealt[1]
    copy_buckets = Counter(salt for (_, value, salt), n in dealt[0].items() if value == "copy" for _ in range(n))
    assert set(copy_buckets) == set(range(8))
    assert max(copy_buckets.values()) - min(copy_buckets.values()) <= 1
