"""Properties of the feature pipeline: no lookahead, tickers never mix, and the
result does not depend on input order or partitioning."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from evpanel.operators import features as feat
from evpanel.schemas import FEATURES
from helpers import panel

prices = st.lists(st.one_of(st.just(0.0), st.floats(1.0, 99.0).map(lambda x: round(x, 2))), min_size=25, max_size=40)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _features(df) -> pd.DataFrame:
    out = feat.bar_features(df).toPandas()
    return out.sort_values(["ticker", "bar_end"]).reset_index(drop=True)


def _vols(n: int, seed: int) -> tuple[list[float], list[float]]:
    yes = [float((i * 7 + seed) % 5) for i in range(n)]
    no = [float((i * 3 + seed) % 4) for i in range(n)]
    return yes, no


@SETTINGS
@given(p=prices, cut=st.integers(5, 20), bump=st.floats(1.0, 30.0))
def test_changing_later_bars_leaves_earlier_features(spark, p, cut, bump):
    yes, no = _vols(len(p), 1)
    base = _features(panel(spark, "AAA-1", p, yes, no))
    changed_p = p[:cut] + [min(99.0, x + bump) for x in p[cut:]]
    changed_yes = yes[:cut] + [y + 1 for y in yes[cut:]]
    changed = _features(panel(spark, "AAA-1", changed_p, changed_yes, no))
    pd.testing.assert_frame_equal(base.loc[:cut, FEATURES], changed.loc[:cut, FEATURES])


@SETTINGS
@given(a=prices, b=prices)
def test_tickers_do_not_affect_each_other(spark, a, b):
    ya, na = _vols(len(a), 2)
    yb, nb = _vols(len(b), 3)
    alone = _features(panel(spark, "AAA-1", a, ya, na))
    both = _features(panel(spark, "AAA-1", a, ya, na).unionByName(panel(spark, "AAA-2", b, yb, nb)))
    pd.testing.assert_frame_equal(alone, both[both["ticker"] == "AAA-1"].reset_index(drop=True))


@SETTINGS
@given(a=prices, parts=st.integers(1, 7))
def test_partitioning_and_order_do_not_matter(spark, a, parts):
    y, n = _vols(len(a), 4)
    df = panel(spark, "AAA-1", a, y, n).unionByName(panel(spark, "BBB-1", list(reversed(a)), n, y))
    reference = _features(df.coalesce(1))
    shuffled = _features(df.orderBy("price").repartition(parts))
    pd.testing.assert_frame_equal(reference, shuffled)
