"""Top rows of groups for a k above Spark's own limit, against sorted rows."""

import random

from pyspark.sql import functions as F

from postmart.operators.topk import GROUP_LIMIT_CONF, top_k_per_group


def test_large_k_equals_sorted_rows_with_one_hot_group(spark):
    dice = random.Random(3)
    rows = [("hot", dice.randrange(500), n) for n in range(6000)] + [(dice.choice(["a", "b", None]), dice.randrange(9), n) for n in range(90)]
    k = int(spark.conf.get(GROUP_LIMIT_CONF)) + 1500
    df = spark.createDataFrame(rows, "name string, views int, id int").repartition(7)
    found = top_k_per_group(df, ["name"], [F.desc("views"), F.asc("id")], k)
    assert found.columns == ["name", "views", "id", "rank"]
    groups = {}
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        groups.setdefault(row[0], []).append(row)
    want = {(*row, place) for mine in groups.values() for place, row in enumerate(mine[:k], 1)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) == k + 90 and set(got) == want
