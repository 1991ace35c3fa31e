"""Connected components, found by one task and in rounds."""

from __future__ import annotations

import random

import pytest

from tillcast.llm.components import components


@pytest.mark.parametrize("task_links", [1000, 20])
def test_components(spark, task_links):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 90)] + [(500, 500)]
    links += [(pick.randrange(1000, 1200), pick.randrange(1000, 1200)) for _ in range(80)]
    pick.shuffle(links)
    root = {i: i for link in links if link[0] != link[1] for i in link}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame(links, "a long, b long").repartition(6)
    assert sorted(map(tuple, components(df, task_links).collect())) == sorted(root.items())


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
