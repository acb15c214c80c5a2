import random

from wattline.llm.graph import connected_components


def test_components_in_any_number_of_lots(spark):
    random.seed(9)
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, x) for x in range(1001, 1200)] + [(random.randrange(2000, 2400), random.randrange(2000, 2400)) for _ in range(250)]
    random.shuffle(links)
    links = [(b - 50, a - 50) if random.random() < 0.5 else (a - 50, b - 50) for a, b in links] + [(7, 7), (9000, 9000)]
    least = {x: x for pair in links if pair[0] != pair[1] for x in pair}
    for _ in links:
        changed = False
        for a, b in links:
            if a != b and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
        if not changed:
            break
    table = spark.createDataFrame(links, "a long, b long")
    for lot in (1_000_000, 200):
        found = connected_components(table, lot).collect()
        assert len(found) == len(least) and {r.node: r.component for r in found} == least
    assert connected_components(table.limit(0)).count() == 0
