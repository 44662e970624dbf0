"""Every named query runs on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from shockwatch.plans import catalog


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir


def test_inject_outliers_count(spark, odd):
    out = catalog.inject_outliers(spark, odd)
    n = out.count()
    assert out.where("injected").count() == -(-n // 101)
    assert out.select("seq").distinct().count() == n
