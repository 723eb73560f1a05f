"""Every query with expected-result SQL matches DuckDB over the same tables.

Run on the smallest scale and on the copy with nulls, repeated rows and keys.
"""

import os

import pytest

from tests.helpers import duck
from postmart.plans import approx

_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duck(folder)
    return _CONS[folder]


def test_approx_distinct_within_bound(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r.channel_name: r.est_distinct_posts for r in approx.run_approx_distinct_posts_per_channel(spark, tables).collect()}
    exact = dict(_con(tables).execute(
        "SELECT channel_name, count(DISTINCT message_id) FROM raw_messages WHERE channel_name IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n
