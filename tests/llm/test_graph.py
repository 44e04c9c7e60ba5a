import random

from propel.llm import graph


def components_of(links):
    """Smallest reachable node of every linked node, by repeated relabelling."""
    root = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for u, v in links:
            low = min(root[u], root[v])
            changed |= root[u] != low or root[v] != low
            root[u] = root[v] = low
    return root


def test_components_match_relabelling(spark):
    rng = random.Random(7)
    nodes = list(range(60))
    rng.shuffle(nodes)
    chain = list(zip(nodes, nodes[1:]))
    hub = [(100, i) for i in range(101, 140)]
    scattered = [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    links = [*chain, *hub, *hub[:5], *scattered]
    links = [(u, v) for u, v in links if u != v]
    got = graph.components(spark.createDataFrame(links, "u long, v long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == components_of(links)


def test_no_links(spark):
    assert graph.components(spark.createDataFrame([], "u long, v long")).isEmpty()
