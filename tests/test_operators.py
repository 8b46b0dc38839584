import datetime as dt

from pyspark.sql import functions as F

from quibble.operators.approx import heavy_hitters
from quibble.operators.checks import all_passed, not_null_checks, unique_check, union_reports
from quibble.operators.components import component_labels, connected_components
from quibble.operators.dedupe import earliest_per_key, latest_per_key
from quibble.operators.ranking import with_global_position
from quibble.operators.sampling import bernoulli_sample

T = dt.datetime


def test_latest_per_key_ties_and_null_keys(spark):
    rows = [
        ("a", T(2024, 1, 1), "f2", 1),
        ("a", T(2024, 1, 2), "f9", 5),
        ("a", T(2024, 1, 2), "f3", 7),
        ("b", T(2024, 1, 1), None, 1),
        ("b", T(2024, 1, 1), "f1", 2),
        (None, T(2024, 1, 1), "f1", 3),
        (None, T(2024, 1, 1), "f1", 3),
    ]
    df = spark.createDataFrame(rows, "k string, load_timestamp timestamp, source_file string, n int")
    got = sorted(latest_per_key(df, ["k"], ["source_file", "n"]).collect(), key=lambda r: (r.k or "", r.n))
    assert [(r.k, r.source_file, r.n) for r in got] == [(None, "f1", 3), (None, "f1", 3), ("a", "f3", 7), ("b", "f1", 2)]
    first = {r.k: r.n for r in earliest_per_key(df, ["k"], ["source_file", "n"]).where("k is not null").collect()}
    assert first == {"a": 1, "b": 2}


def test_latest_per_key_plans_partial_limit(spark):
    df = spark.range(100).select((F.col("id") % 3).cast("string").alias("k"), F.current_timestamp().alias("load_timestamp"))
    plan = latest_per_key(df, ["k"], [])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_checks_count_failures(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (2, None), (None, "y")], "id int, name string")
    report = union_reports([not_null_checks(df, "t", ["id", "name"]), unique_check(df, "t", "id"),
                            unique_check(df, "t", "name")])
    got = {(r.column_name, r.check_name): (r.failures, r.passed) for r in report.collect()}
    assert got == {("id", "not_null"): (1, False), ("name", "not_null"): (1, False),
                   ("id", "unique"): (1, False), ("name", "unique"): (1, False)}
    assert all_passed(report).first().passed is False
    clean = not_null_checks(spark.createDataFrame([(1,)], "id int"), "t", ["id"])
    assert all_passed(clean).first().passed is True


def test_connected_components_transitive(spark):
    edges = spark.createDataFrame(
        [("c3", "e1"), ("c1", "e1"), ("c3", "e2"), ("c4", "e2"), ("c5", "e3")], "cid string, email string"
    )
    ids = spark.createDataFrame([(c,) for c in ["c1", "c2", "c3", "c4", "c5"]], "cid string")
    got = {r.cid: (r.cluster_id, r.cluster_size) for r in connected_components(edges, "cid", "email", ids).collect()}
    assert got == {"c1": ("c1", 3), "c3": ("c1", 3), "c4": ("c1", 3), "c2": ("c2", 1), "c5": ("c5", 1)}


def test_global_position_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(n,) for n in ["b", "a", "d", "c"]], "name string").repartition(3)
    got = [(r.name, r.position) for r in with_global_position(df, [F.col("name")]).collect()]
    assert sorted(got) == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]


def test_sample_is_reproducible_and_near_fraction(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = bernoulli_sample(df, 0.05, 7)
    b = bernoulli_sample(df.repartition(5), 0.05, 7)
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())
    n = a.count()
    assert abs(n - 1000) <= 4 * 1000**0.5 + 1


def test_heavy_hitters_exact_threshold(spark):
    rows = [("hot",)] * 30 + [(f"c{i}",) for i in range(70)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "customer_id string")
    got = {r.customer_id: r.approx_complaints for r in heavy_hitters(df, "customer_id", 0.02).collect()}
    assert got == {"hot": 30.0}


def test_component_labels_long_chain_and_star(spark):
    # A shuffled chain of 151 nodes, a star around its largest node, a
    # repeated link, a self link and a link without an end.
    chain = [((i * 37) % 151, ((i + 1) * 37) % 151) for i in range(150)]
    star = [(900, n) for n in range(500, 540)]
    links = spark.createDataFrame([*chain, *chain[:3], *star, (700, 700), (701, None)], "a int, b int")
    got = {r.node: r.component for r in component_labels(links).collect()}
    assert got == {**{n: 0 for n in range(151)}, **{n: 500 for n in [*range(500, 540), 900]}, 700: 700}
    assert component_labels(links.limit(0)).collect() == []
