"""Successors of rows and connected components, against plain Python versions."""

import pytest
from pyspark.sql import functions as F

from payline.llm import components as star
from payline.llm import ranges


@pytest.mark.parametrize("ids", [[], [7], [*range(300), *range(10**15, 10**15 + 40), -(10**17)]])
def test_each_row_is_followed_by_its_successor(spark, monkeypatch, ids):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 20)
    rows, following = ranges.in_ranges(spark.createDataFrame([(i,) for i in ids], "id long").repartition(3), "id")
    rows = rows.withColumn("next", F.lead("id").over(following)).where("not _extra")
    order = sorted(ids)
    assert {r.id: r.next for r in rows.collect()} == dict(zip(order, order[1:] + order[:1]))
    sizes = [r["count"] for r in rows.groupBy("_range").count().collect()]
    assert max(sizes, default=0) <= 60


@pytest.mark.parametrize("hub_links", [2, 1000])
def test_components_of_hubs_and_chains(spark, monkeypatch, hub_links):
    monkeypatch.setattr(star, "HUB_LINKS", hub_links)
    hub = [(500, i) for i in range(400, 600)]
    chain = [(i, i + 1) for i in range(1000, 1040)]
    links = spark.createDataFrame([*hub, *chain, (550, 9), (2000, 2000), (3001, 3000), (3000, 3001)], "a long, b long")
    roots = {r.node: r.root for r in star.components(links).collect()}
    assert roots == {i: 9 for i in range(400, 600)} | {i: 1000 for i in range(1001, 1041)} | {3001: 3000}
