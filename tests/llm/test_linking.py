"""Test union-find and verify that linking misses no matches within a bucket."""

import random

from panelkit.llm import linking
from panelkit.llm.union_find import UnionFind
from panelkit.operators.columns import create_small_df
from panelkit.storage import ScratchSpace
from tests.llm.made_up import brute_force_components
from tests.support import collect_rows


def test_union_find_resolves_shuffled_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(-50, 50), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5_000, leaf) for leaf in range(1_000, 3_000)),
        (7_000, 7_000),
    ]
    with ScratchSpace(spark) as scratch:
        union_find = UnionFind(spark, scratch)
        union_find.union(create_small_df(spark, edges, "low long, high long"))
        roots = dict(collect_rows(union_find.parents))
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        [*range(1_000, 3_000), 5_000], 1_000
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_hot_bucket_components_match_brute_force(spark, monkeypatch):
    overrides = {
        "HOT_SAMPLE_SHARE": 0.5,
        "HOT_SAMPLE_ROWS": 22,
        "CROWDED_BUCKET": 4,
        "MAX_HUBS_PER_PASS": 20,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(linking, name, value)
    rng = random.Random(2)
    sets = {node: set(rng.sample(range(14), rng.randint(4, 9))) for node in range(120)}
    items_df = create_small_df(
        spark, enumerate(map(list, sets.values())), "node long, content array<long>"
    )
    with ScratchSpace(spark) as scratch:
        edges_df = linking.star_edges(
            items_df.selectExpr("node", "array(-1L, node DIV 2) AS buckets"), scratch
        )
        assert edges_df.count() == 119 + 60
        roots = dict(
            collect_rows(linking.JaccardLinker(70, scratch).groups(edges_df, items_df))
        )
    assert roots == {
        node: root
        for node, root in brute_force_components(sets, 70).items()
        if node != root
    }
    assert 20 < len(roots) < 100
