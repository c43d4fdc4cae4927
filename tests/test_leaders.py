"""Tests that top-N per group matches a full sort and that its query plan bounds task size."""

import random

import pytest
from pyspark.sql.functions import col

from taxiway.operators.frames import create_small_df
from taxiway.operators.leaders import top_n_per_group
from tests.compare import assert_rows_equal

SCHEMA = "key string, n long, name long"
SORT_COLUMNS = ("n", "name")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partitions", [1, 40])
def test_top_n_matches_sorting_each_group(spark, configure, partitions):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    rng = random.Random(0)
    keys = ["hot"] * 2000 + [None] * 50 + ["few"] * 3
    rows = [(key, rng.randrange(100), name) for name, key in enumerate(keys)]
    expected = [
        (*row, rank)
        for key in set(keys)
        for rank, row in enumerate(sorted(row for row in rows if row[0] == key)[:7], 1)
    ]
    repartitioned_df = create_small_df(spark, rows, SCHEMA).repartition("name")
    assert_rows_equal(
        top_n_per_group(repartitioned_df, ["key"], SORT_COLUMNS, 7), expected
    )


def test_top_n_of_empty_input_is_empty(spark):
    assert top_n_per_group(
        create_small_df(spark, [], SCHEMA), ["key"], SORT_COLUMNS, 7
    ).isEmpty()


@pytest.mark.parametrize(("partitions", "levels"), [(16, 1), (200, 2), (50_000, 4)])
def test_partial_group_limit_is_applied_before_every_shuffle(
    spark, configure, capsys, partitions, levels
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    df = spark.range(100).select((col("id") % 2).alias("key"), col("id").alias("n"))
    top_n_per_group(df, ["key"], ["n"], 7).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("7, Partial") == levels
