"""Medians by counting against sorted values."""

import random
from statistics import median

from postmart.operators.order_statistics import exact_medians


def test_medians_equal_sorted_ones_with_one_hot_group(spark):
    make = random.Random(4)
    limits = (-(1 << 31), (1 << 31) - 1)
    rows = [("hot", make.choice([0, 1, make.randint(*limits)]), "x") for _ in range(3001)]
    rows += [(f"g{make.randrange(40)}", make.choice([*limits, 5, 70_000]), "x") for _ in range(800)] + [(None, 3, "x"), (None, 4, "x"), ("none", None, "x")]
    got = {r.name: (r.n, r["median"]) for r in exact_medians(spark.createDataFrame(rows, "name string, views int, n string").drop("n"), ["name"], "views").collect()}
    values = {}
    for name, value, _ in rows:
        if value is not None:
            values.setdefault(name, []).append(value)
    assert got == {name: (len(mine), median(mine)) for name, mine in values.items()}
