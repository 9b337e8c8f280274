import random

from tests.comparing import to_row_counts
from tillstream.operators.graph import connected_components


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(1_000, 1_200)),
        (7_000, 7_000),
    ]
    edges += [(2**63 - 1, n) for n in range(2_000, 2_400)]
    edges += [
        (rng.randint(3_000, 3_300), rng.randint(3_000, 3_300)) for _ in range(200)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        (node, min(component)): 1
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        to_row_counts(
            connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
        )
        == expected
    )


def test_long_chain_retains_only_final_iteration_checkpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillstream.scratch.shared_folder", lambda _: tmp_path)
    components_df = connected_components(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert to_row_counts(components_df.groupBy("root").count()) == {(0, 20_000): 1}
    assert len(list(tmp_path.glob("tillstream/*"))) == 1
