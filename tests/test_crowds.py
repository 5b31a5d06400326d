"""Co-authors of persons on publications with very many authors."""

from dataclasses import replace

import pytest

from pubgraph.operators.analytics import author_profiles, top_coauthors_per_author
from pubgraph.plans import inputs


@pytest.mark.parametrize("report", [author_profiles, top_coauthors_per_author])
def test_large_publications_need_no_pairs(spark, small_dir, report):
    g = inputs.graph(spark, small_dir)
    expected = sorted(map(repr, report(g).collect()))
    for large in (1, 3):
        assert sorted(map(repr, report(g, large=large).collect())) == expected
