"""Iterative jobs reach their results without needless rounds."""

from aerograph.plans import components
from tests.small_graph import small_graph


def _network(spark, legs):
    """Made-up airports 1 to 12 with the given legs."""
    vertices = [(n, "airport", f"A{n}", None, None, None, None) for n in range(1, 13)]
    return small_graph(spark, vertices, [(k, a, b, "route") for k, (a, b) in enumerate(legs)])


def test_main_strong_component_is_not_coloured(spark, monkeypatch):
    ring = [(n, n + 1) for n in range(2, 9)] + [(9, 2), (2, 5), (5, 2)]
    g = _network(spark, [*ring, (1, 2), (9, 10), (10, 11)])

    def refuse(*args, **kwargs):
        raise AssertionError("the main component was coloured")

    monkeypatch.setattr(components, "propagate_min", refuse)
    got = {r.id: r.component for r in components.strongly_connected_components(g).collect()}
    assert got == {n: 2 if 2 <= n <= 9 else n for n in range(1, 13)}
