"""Chart images: well-formed SVG whose marks are exactly the tables they draw."""

import xml.etree.ElementTree as ET

import pytest

from hyperweave.operators import charts, cleaning, degrees, model
from hyperweave.plans import graph
from tests.fixtures import TINY_ROWS, publications

SVG = "{http://www.w3.org/2000/svg}"

# Made-up names and titles with characters that must be escaped in XML.
ODD_ROWS = TINY_ROWS + [
    ("k20", "Fish & <Chips>", "2023", "V2", ["Ann Lee", "O'Neil \"Q\" & Co"]),
    ("k21", "Tab\tand bell\x07", "2024", "V2", ["Ann Lee", "Ctrl\x01Char"]),
]


@pytest.fixture(scope="module")
def hyper(spark):
    return model.from_records(cleaning.clean_publications(publications(spark, ODD_ROWS)))


@pytest.fixture(scope="module")
def drawn(hyper):
    rows = charts.draw_charts(graph.chart_marks(hyper, bins=7, k=5, per_vertex=2)).collect()
    return {r.chart: r for r in rows}


def marks(image, tag, cls):
    return [e for e in ET.fromstring(image).iter(SVG + tag) if e.get("class") == cls]


def test_one_parseable_svg_per_chart(drawn):
    assert set(drawn) == {"vertex_degrees", "hyperedge_sizes", "hub_view"}
    for r in drawn.values():
        root = ET.fromstring(r.image)
        assert r.format == "svg" and root.tag == SVG + "svg"
        assert int(root.get("width")) == r.width and int(root.get("height")) == r.height


@pytest.mark.parametrize("chart", ["vertex_degrees", "hyperedge_sizes"])
def test_bars_are_the_histogram(hyper, drawn, chart):
    table = hyper.vertices() if chart == "vertex_degrees" else hyper.hyperedges()
    want = [(r.lower, r.upper, r.freq) for r in degrees.degree_histogram(table, 7).collect()]
    bars = marks(drawn[chart].image, "rect", "bar")
    got = sorted((float(b.get("data-lower")), float(b.get("data-upper")), int(b.get("data-freq"))) for b in bars)
    assert len(got) == 7
    for (gl, gu, gf), (wl, wu, wf) in zip(got, want):
        assert gf == wf and abs(gl - wl) < 1e-4 and abs(gu - wu) < 1e-4
    heights = {int(b.get("data-freq")): float(b.get("height")) for b in bars}
    top = max(heights)
    assert all(abs(h - heights[top] * f / top) < 1e-3 for f, h in heights.items())


def test_hub_view_draws_every_node_and_link(hyper, drawn):
    nodes, links = graph.hub_view(hyper, 5, 2)
    want_nodes = {(r.side, r.id) for r in nodes.collect()}
    image = drawn["hub_view"].image
    got_nodes = {(int(c.get("data-side")), c.get("data-id")) for c in marks(image, "circle", "node")}
    assert got_nodes == want_nodes
    assert len(marks(image, "line", "link")) == links.count()


def test_labels_are_escaped(drawn):
    texts = [t.text or "" for t in ET.fromstring(drawn["hub_view"].image).iter(SVG + "text")]
    assert any("&" in t for t in texts)
    assert not any("\x01" in t or "\x07" in t for t in texts)


def test_write_charts_round_trip(spark, drawn, hyper, workdir):
    frame = charts.draw_charts(graph.chart_marks(hyper, bins=7, k=5, per_vertex=2))
    charts.write_charts(frame, workdir + "/charts")
    back = spark.read.text(workdir + "/charts", wholetext=True).collect()
    # The text format ends each image with a line break.
    assert sorted(r.value.removesuffix("\n") for r in back) == sorted(r.image for r in drawn.values())
