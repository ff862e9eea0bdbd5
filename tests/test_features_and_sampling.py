"""Labels, keyed samples, folds, vocabularies, one-hot arrays and slot names."""

import math

from pyspark.sql import functions as F

from tarmac.functions import delay_label, hash_cutoff, keyed_hash
from tarmac.operators import features
from tarmac.operators.sampling import stratified_sample, with_fold


def test_label_boundaries(spark):
    df = spark.createDataFrame([(0.0,), (39.99,), (40.0,), (math.inf,), (-1.0,), (math.nan,), (None,)], "d double")
    got = [r["label"] for r in df.select(delay_label("d").alias("label")).collect()]
    assert got == [0.0, 0.0, 1.0, 1.0, 0.0, None, None]
    # the carrier count uses a strict threshold: only infinity passes among these
    strict = df.where((F.col("d") > 40) & ~F.isnan("d")).count()
    assert strict == 1


def test_keyed_hash_is_md5_prefix(spark):
    import hashlib

    ids = ["a1", "WN_2017-01-02_ATL_BOS_1", "", "é"]
    df = spark.createDataFrame([(i,) for i in ids], "k string")
    got = [r["h"] for r in df.select(keyed_hash("36", "k").alias("h")).collect()]
    assert got == [int(hashlib.md5(f"36:{i}".encode()).hexdigest()[:8], 16) for i in ids]
    assert hash_cutoff(0.29) == 1245540515


def test_sample_and_folds_ignore_partitioning(spark):
    rows = [(f"id{i}", float(i % 2)) for i in range(2000)]
    a = spark.createDataFrame(rows, "_id string, label double").repartition(1)
    b = spark.createDataFrame(rows, "_id string, label double").repartition(7)
    sa = {tuple(r) for r in with_fold(stratified_sample(a)).collect()}
    sb = {tuple(r) for r in with_fold(stratified_sample(b)).collect()}
    assert sa == sb
    assert all(r[1] == 1.0 for r in sa if r[1] == 1.0) and sum(1 for r in sa if r[1] == 1.0) == 1000
    on_time = sum(1 for r in sa if r[1] == 0.0)
    assert 200 < on_time < 400
    assert {r[2] for r in sa} == {0, 1, 2}


def test_unlisted_class_is_dropped(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 1.0)], "_id string, label double")
    assert [r["label"] for r in stratified_sample(df, {1.0: 1.0}).collect()] == [1.0]


def test_index_ties_sort_as_text(spark):
    df = spark.createDataFrame([(10,), (2,), (7,), (7,)], "dofW int")
    d = features.category_dictionary(df, ("dofW",))
    assert [(r["value"], r["idx"]) for r in d.orderBy("idx").collect()] == [("7", 0), ("10", 1), ("2", 2)]


def test_one_hot_widths_and_unseen_values(spark):
    train = spark.createDataFrame([(10,), (2,), (7,), (7,)], "dofW int")
    d = features.category_dictionary(train, ("dofW",))
    sizes = features.vocabulary_sizes(d, ("dofW",))
    idx = features.index_categories(train, d, ("dofW",))
    rows = idx.select("dofW", features.one_hot(F.col("dofW_indexed"), sizes["dofW"]).alias("full"),
                      features.one_hot(F.col("dofW_indexed"), sizes["dofW"], drop_last=True).alias("drop")).collect()
    by = {r["dofW"]: (r["full"], r["drop"]) for r in rows}
    assert by[7] == ([1.0, 0.0, 0.0], [1.0, 0.0])
    assert by[2] == ([0.0, 0.0, 1.0], [0.0, 0.0])
    unseen = spark.createDataFrame([(99,)], "dofW int")
    assert features.index_categories(unseen, d, ("dofW",)).count() == 0
    assert features.index_categories(unseen, d, ("dofW",), how="left").first()["dofW_indexed"] is None


def test_single_value_column_gives_empty_drop_last(spark):
    df = spark.createDataFrame([("x",), ("x",)], "carrier string")
    d = features.category_dictionary(df, ("carrier",))
    idx = features.index_categories(df, d, ("carrier",))
    assert idx.select(features.one_hot(F.col("carrier_indexed"), 1, drop_last=True).alias("e")).first()["e"] == []


def test_slot_names_put_destination_before_origin(spark):
    df = spark.createDataFrame(
        [("AA", "ORG1", "DST1", 1), ("AA", "ORG1", "DST2", 1), ("BB", "ORG2", "DST1", 2)],
        "carrier string, origin string, dest string, dofW int")
    d = features.category_dictionary(df)
    sizes = features.vocabulary_sizes(d)
    names = [r["name"] for r in features.feature_dictionary(spark, d, sizes).orderBy("idx").collect()]
    assert names[:2] == ["carrier_encoded_AA", "carrier_encoded_BB"]
    assert names[2:4] == ["dest_encoded_DST1", "dest_encoded_DST2"]
    assert names[4:6] == ["origin_encoded_ORG1", "origin_encoded_ORG2"]
    assert names[6:8] == ["dofW_encoded_1", "dofW_encoded_2"]
    assert names[8:] == ["crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist"]


def test_single_class_balance_is_one_row_at_100(spark):
    from tarmac.operators.explore import class_balance, class_counts

    df = spark.createDataFrame([(0.0,)] * 7, "label double")
    rows = class_balance(class_counts(df, "all")).collect()
    assert [(r["stage"], r["delayed"], r["pct"]) for r in rows] == [("all", 0.0, 100.0)]


def test_balance_rounds_half_to_even(spark):
    from tarmac.operators.explore import class_balance

    counts = spark.createDataFrame([("s", 0.0, 1), ("s", 1.0, 799)], "stage string, delayed double, n bigint")
    got = {r["delayed"]: r["pct"] for r in class_balance(counts).collect()}
    assert got == {0.0: 0.12, 1.0: 99.88}


def test_null_category_counts_as_a_value(spark):
    from tarmac.operators.explore import column_cardinality

    df = spark.createDataFrame([("a",), ("a",), (None,)], "carrier string")
    assert column_cardinality(df, ("carrier",)).first()["n_distinct"] == 2
