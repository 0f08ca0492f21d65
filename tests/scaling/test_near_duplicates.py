"""Near duplicates are removed with a single join, except in areas of high link density."""

from __future__ import annotations

import math
import random

from streetloom.operators.duplicates import drop_near_duplicates
from tests.helpers import (
    LINKS_SCHEMA,
    create_df,
    collect_sorted,
    get_shuffles,
    session_with_limits,
)


def test_single_join_and_clique_strategies_agree_across_patch_boundaries(spark):
    rng = random.Random(4)
    midpoints = [(rng.uniform(-0.2, 3), rng.uniform(-0.2, 3)) for _ in range(80)]
    midpoints += [(rng.uniform(-2, 0), rng.uniform(-2, 2)) for _ in range(20)]
    rng.shuffle(midpoints)
    links = [(n, x - 1, y, x + 1, y) for n, (x, y) in enumerate(midpoints)]
    expected = [
        links[n]
        for n, point in enumerate(midpoints)
        if all(math.dist(point, earlier) > 0.5 for earlier in midpoints[:n])
    ]

    single_join_df = drop_near_duplicates(create_df(spark, links, LINKS_SCHEMA), 0.25)
    assert len(get_shuffles(single_join_df)) == 2
    assert collect_sorted(single_join_df) == expected
    assert (
        collect_sorted(
            drop_near_duplicates(
                create_df(
                    session_with_limits(spark, joinKeyRows=40), links, LINKS_SCHEMA
                ),
                0.25,
            )
        )
        == expected
    )
