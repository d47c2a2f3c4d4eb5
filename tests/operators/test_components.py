from collections import defaultdict

from portal_uptake.operators import components
from portal_uptake.operators.components import connected_components
from portal_uptake.session import ROWS_PER_TASK, temporary_settings


def test_chains_stars_and_rings_each_form_one_component(spark, at_any_size):
    graphs = {
        "chain": [(i, i + 1) for i in range(120)],
        "star": [(0, i) for i in range(1, 60)],
        "ring": [(i, (i + 1) % 5) for i in range(5)],
        "pair": [(1, 0)],
    }
    edges = [
        (f"{name} {a}", f"{name} {b}")
        for name, edge_list in graphs.items()
        for a, b in edge_list
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect():
        nodes_by_component[component].append(node)

    expected = [
        sorted({f"{name} {node}" for edge in edge_list for node in edge})
        for name, edge_list in graphs.items()
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(expected)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_plan_size_estimates_stay_bounded_across_iterations(spark, monkeypatch):
    size_estimates = []

    def contract_first_edge(edges, seed):
        """Merge only the first two nodes of a chain to simulate the slowest possible contraction."""
        size_estimates.append(
            int(edges._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
        return nodes.selectExpr("node", f"greatest(node, {seed + 1}) AS into")

    monkeypatch.setattr(components, "_lowest_neighbour", contract_first_edge)
    with temporary_settings(spark, {ROWS_PER_TASK: "2"}):
        actual = connected_components(
            spark.range(24, numPartitions=1).selectExpr("id AS a", "id + 1 AS b")
        ).collect()
    assert len(size_estimates) == 22 and max(size_estimates) < 100_000
    assert len(actual) == 25 and len({row.component for row in actual}) == 1
