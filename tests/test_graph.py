"""Compare graph algorithms with in-memory traversals on chains, cycles, stars and random graphs."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import create_autospec

import pytest

from musterroll.operators.graph import (
    resolve_chain_ends,
    connected_components,
    find_nearest_source,
)
from musterroll.plans.person_graph import compute_alias_distances
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.storage import list_names
from tests.support import to_multiset


@pytest.fixture
def scratch(spark):
    with ScratchFolder(spark, "graph") as folder:
        yield folder


def compute_shortest_distances(start, edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_component_id_is_smallest_node_id(frame, scratch):
    rng = Random(0)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *pairwise(range(300, 400)),
        *pairwise([*range(400, 410), 400]),
        *((599, leaf) for leaf in range(500, 599)),
        *(tuple(rng.sample(range(600, 800), 2)) for _ in range(120)),
    ]
    edges_with_invalid_df = frame("one int, other int", *edges, (900, 900), (1, None))
    components_df = connected_components(edges_with_invalid_df, scratch)
    nodes = {node for edge in edges for node in edge}
    assert to_multiset(components_df) == to_multiset(
        (node, min(compute_shortest_distances(node, edges))) for node in nodes
    )


def test_resolves_chain_ends_and_detects_cycles(frame, scratch):
    rng = Random(0)
    successors = dict(pairwise(range(130)))
    successors |= dict(pairwise([*range(200, 220), 212])) | {300: 301, 301: 300}
    successors |= {node: rng.randrange(400, 520) for node in range(400, 500)}

    def find_chain_end(node):
        for hops in range(len(successors) + 1):
            if node not in successors:
                return node, hops
            node = successors[node]
        return None, None

    chain_ends_df = resolve_chain_ends(
        frame("node int, successor int", *successors.items()), scratch
    )
    assert to_multiset(chain_ends_df) == to_multiset(
        (node, successor, *find_chain_end(node))
        for node, successor in successors.items()
    )


def test_nearest_source_breaks_ties_by_smallest_id(frame, scratch):
    rng = Random(0)
    edges = [
        *{tuple(sorted(rng.sample(range(150), 2))) for _ in range(170)},
        *pairwise(range(200, 213)),
        *pairwise([300, 301, 302, 300]),
        *pairwise([*range(400, 409), 400]),
        *pairwise([*range(500, 512), 504]),
    ]
    sources = [*rng.sample(range(150), 12), 200, 212, 212, 403, 500, 999, None]

    expected = []
    for node in {node for edge in edges for node in edge}:
        reachable_sources = [
            (hops, n)
            for n, hops in compute_shortest_distances(node, edges).items()
            if n in sources
        ]
        if reachable_sources:
            hops, source = min(reachable_sources)
            expected.append((node, source, hops))

    edges_df = frame("one int, other int", *edges)
    sources_df = frame("id int", *zip(sources))
    assert (206, 200, 6) in expected
    assert to_multiset(
        find_nearest_source(edges_df, sources_df, scratch)
    ) == to_multiset(expected)


def test_nearest_source_converges_in_few_iterations_on_long_chain(
    spark, frame, scratch
):
    chain_df = frame("one int, other int", *pairwise(range(2000)))
    nearest_df = find_nearest_source(chain_df, frame("id int", (0,)), scratch)
    assert to_multiset(nearest_df) == to_multiset(
        (node, 0, node) for node in range(2000)
    )
    assert len(list_names(spark, scratch.path)) < 20


def test_alias_distances_converge_in_few_iterations_on_duplicate_chain(
    frame, monkeypatch
):
    icns = [f"{number:03}" for number in range(200)]
    rows = [
        (icn, site, f"id{index + 1}", "Y")
        for index, pair in enumerate(pairwise(icns))
        for icn in pair
        for site in (1, 2)
    ]
    log_df = frame(
        "icn string, site_sid long, site_identifier string, pow_flag string", *rows
    )
    append_spy = create_autospec(ScratchFolder.append, side_effect=ScratchFolder.append)
    monkeypatch.setattr(ScratchFolder, "append", append_spy)

    aliases_df = compute_alias_distances(log_df, frame("icn string", ("000",)))

    assert to_multiset(aliases_df) == to_multiset(
        (icn, "000", int(icn)) for icn in icns[1:]
    )
    assert append_spy.call_count <= 4


def test_site_identifier_does_not_collide_with_identical_icn(frame):
    log_df = frame(
        "icn string, site_sid long, site_identifier string, pow_flag string",
        ("1", 9, "3", None),
        ("2", 9, "3", "Y"),
        ("3", 9, "4", "Y"),
    )
    aliases_df = compute_alias_distances(log_df, frame("icn string", ("1",)))
    assert to_multiset(aliases_df) == to_multiset([("2", "1", 1), ("3", None, None)])
