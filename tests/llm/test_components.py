"""Connected components against a plain search, on made-up links."""

import random

from strata.llm.components import connected_components


def test_labels_are_the_smallest_reachable_nodes(spark):
    rng = random.Random(7)
    links = [(i, i + 1) for i in range(100, 140)]  # a chain
    links += [(i, 50) for i in range(60, 90)] + [(50, 3), (3, 50), (4, 4), (None, 5)]  # a hub, a loop and a null end
    links += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(45)]
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    label: dict[int, int] = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in label:
                label[at] = start
                todo += near[at]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(got) == len(label) and {r["node"]: r["label"] for r in got} == label
