"""Charts of degree distributions and of the hub view, drawn as SVG images.

Spark computes everything a chart shows: the equal-width histograms and the
ranked hub view are aggregates whose size is fixed by the number of bins and
by the top-k parameters, not by the data. The marks of all charts go into one
long table keyed by chart name, and ``groupBy(chart).applyInPandas`` draws
each chart in its own task from its few hundred marks. The result has one row
per chart with the image as SVG text, which a report can embed directly or
``write_charts`` can save as files.
"""

from __future__ import annotations

import math
import re
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperweave.operators.degrees import degree_distribution
from hyperweave.operators.model import HYPEREDGE_SIDE, VERTEX_SIDE

MARK_SCHEMA = (
    "chart string, title string, kind string, lower double, upper double, freq long, "
    "id string, side int, degree long, position double, label string, src string, dst string"
)
CHART_SCHEMA = "chart string, format string, width int, height int, image string"
PROJECTION_CHART_SCHEMA = "chart string, marks long, links long, mean double, image string"

WIDTH, HEIGHT, MARGIN = 720, 440, 56
HUB_HEIGHT_PER_NODE = 14
_NOT_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")


def _mark_columns(df: DataFrame, chart: str, title: str, kind: str) -> DataFrame:
    """Fill the columns of MARK_SCHEMA that ``df`` lacks with nulls."""
    cols = {c.strip().split(" ")[0]: c.strip().split(" ")[1] for c in MARK_SCHEMA.split(",")}
    fixed = {"chart": F.lit(chart), "title": F.lit(title), "kind": F.lit(kind)}
    return df.select(
        *[
            (fixed[name] if name in fixed else F.col(name) if name in df.columns else F.lit(None))
            .cast(typ)
            .alias(name)
            for name, typ in cols.items()
        ]
    )


def histogram_marks(histogram: DataFrame, chart: str, title: str) -> DataFrame:
    """Bars from ``(bin, lower, upper, freq)``."""
    return _mark_columns(histogram, chart, title, "bar")


def hub_marks(nodes: DataFrame, links: DataFrame, chart: str, title: str) -> DataFrame:
    """Nodes ``(id, side, degree, position, label)`` and links ``(vertex_id, hyperedge_id)``."""
    node_marks = _mark_columns(nodes, chart, title, "node")
    link_marks = _mark_columns(
        links.select(F.col("vertex_id").alias("src"), F.col("hyperedge_id").alias("dst")), chart, title, "link"
    )
    return node_marks.unionByName(link_marks)


def draw_charts(marks: DataFrame) -> DataFrame:
    """``(chart, format, width, height, image)``: one SVG image per chart name."""
    return marks.groupBy("chart").applyInPandas(_draw_group, CHART_SCHEMA)


def write_charts(charts: DataFrame, path: str) -> None:
    """Save each chart's image as text under ``path/chart=NAME/``."""
    charts.select("chart", "image").write.mode("overwrite").partitionBy("chart").text(path)


def _text(value) -> str:
    return escape(_NOT_XML.sub("", "" if value is None or value != value else str(value)))


def _number(x: float) -> str:
    return f"{x:.6g}"


def _svg(title: str, width: int, height: int, body: str) -> str:
    return (
        f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}" '
        f'viewBox="0 0 {width} {height}" font-family="sans-serif" font-size="11">'
        f'<rect width="{width}" height="{height}" fill="white"/>'
        f'<text x="{width / 2}" y="20" text-anchor="middle" font-size="14">{_text(title)}</text>'
        f"{body}</svg>"
    )


def _draw_group(marks: pd.DataFrame) -> pd.DataFrame:
    chart = marks["chart"].iloc[0]
    title = marks["title"].iloc[0]
    if (marks["kind"] == "bar").any():
        width, height, body = _bars(marks[marks["kind"] == "bar"])
    else:
        # Sorted, as Spark delivers marks in any order and equal data should give equal images.
        nodes = marks[marks["kind"] == "node"].sort_values(["side", "position", "id"])
        width, height, body = _hub(nodes, marks[marks["kind"] == "link"].sort_values(["src", "dst"]))
    image = _svg(title, width, height, body)
    return pd.DataFrame([{"chart": chart, "format": "svg", "width": width, "height": height, "image": image}])


def _bars(bars: pd.DataFrame) -> tuple[int, int, str]:
    """A bar per bin, heights linear in frequency, axis ends labelled."""
    bars = bars.sort_values("lower")
    n = len(bars)
    plot_w, plot_h = WIDTH - 2 * MARGIN, HEIGHT - 2 * MARGIN
    top = int(bars["freq"].max())
    scale = plot_h / top if top > 0 else 0.0
    step = plot_w / n
    parts = []
    for i, (lower, upper, freq) in enumerate(zip(bars["lower"], bars["upper"], bars["freq"])):
        h = float(freq) * scale
        parts.append(
            f'<rect class="bar" x="{_number(MARGIN + i * step)}" y="{_number(HEIGHT - MARGIN - h)}" '
            f'width="{_number(max(step - 1.0, 1.0))}" height="{_number(h)}" fill="#4a78b0" '
            f'data-lower="{_number(lower)}" data-upper="{_number(upper)}" data-freq="{int(freq)}"/>'
        )
    base, left = HEIGHT - MARGIN, MARGIN
    parts.append(f'<line x1="{left}" y1="{base}" x2="{WIDTH - MARGIN}" y2="{base}" stroke="black"/>')
    parts.append(f'<line x1="{left}" y1="{base}" x2="{left}" y2="{MARGIN}" stroke="black"/>')
    lo, hi = float(bars["lower"].iloc[0]), float(bars["upper"].iloc[-1])
    parts.append(f'<text x="{left}" y="{base + 16}" text-anchor="middle">{_number(lo)}</text>')
    parts.append(f'<text x="{WIDTH - MARGIN}" y="{base + 16}" text-anchor="middle">{_number(hi)}</text>')
    parts.append(f'<text x="{left - 6}" y="{MARGIN + 4}" text-anchor="end">{top}</text>')
    parts.append(f'<text x="{left - 6}" y="{base}" text-anchor="end">0</text>')
    parts.append(f'<text x="{WIDTH / 2}" y="{HEIGHT - 16}" text-anchor="middle">degree</text>')
    return WIDTH, HEIGHT, "".join(parts)


def _hub(nodes: pd.DataFrame, links: pd.DataFrame) -> tuple[int, int, str]:
    """Two columns, vertices left and hyperedges right, each ordered by rank; a line per link."""
    per_side = max(int((nodes["side"] == VERTEX_SIDE).sum()), int((nodes["side"] == HYPEREDGE_SIDE).sum()), 1)
    height = max(HEIGHT, 2 * MARGIN + per_side * HUB_HEIGHT_PER_NODE)
    span = height - 2 * MARGIN
    column = {VERTEX_SIDE: WIDTH * 0.3, HYPEREDGE_SIDE: WIDTH * 0.7}
    top_degree = max(int(nodes["degree"].max()) if len(nodes) else 1, 1)
    where = {}
    circles = []
    for node_id, side, degree, position, label in zip(
        nodes["id"], nodes["side"], nodes["degree"], nodes["position"], nodes["label"]
    ):
        x, y = column[int(side)], MARGIN + float(position) * span
        where[(int(side), node_id)] = (x, y)
        r = 3.0 + 5.0 * (float(degree) / top_degree) ** 0.5
        fill = "#d9822b" if int(side) == VERTEX_SIDE else "#4a78b0"
        anchor, dx = ("end", -r - 4) if int(side) == VERTEX_SIDE else ("start", r + 4)
        circles.append(
            f'<circle class="node" cx="{_number(x)}" cy="{_number(y)}" r="{_number(r)}" fill="{fill}" '
            f'data-id="{_text(node_id)}" data-side="{int(side)}" data-degree="{int(degree)}"/>'
            f'<text x="{_number(x + dx)}" y="{_number(y + 4)}" text-anchor="{anchor}">{_text(label)}</text>'
        )
    lines = []
    for src, dst in zip(links["src"], links["dst"]):
        a, b = where.get((VERTEX_SIDE, src)), where.get((HYPEREDGE_SIDE, dst))
        if a is None or b is None:
            continue
        lines.append(
            f'<line class="link" x1="{_number(a[0])}" y1="{_number(a[1])}" x2="{_number(b[0])}" '
            f'y2="{_number(b[1])}" stroke="#999" stroke-opacity="0.6"/>'
        )
    return WIDTH, int(height), "".join(lines) + "".join(circles)


def degree_marks(degrees: DataFrame, chart: str, title: str) -> DataFrame:
    """One bar per occurring degree, and one mark with the mean that is there even without rows."""
    bars = degree_distribution(degrees).withColumn("lower", F.col("degree"))
    mean = degrees.agg(F.avg("degree").alias("lower"))
    return _mark_columns(bars, chart, title, "bar").unionByName(_mark_columns(mean, chart, title, "mean"))


def network_marks(pairs: DataFrame, chart: str, title: str) -> DataFrame:
    """Links from ``(src, dst)``, where a null ``dst`` stands for a vertex without any, and a frame."""
    frame = pairs.sparkSession.range(1).select(F.lit(None).alias("lower"))
    return _mark_columns(pairs, chart, title, "link").unionByName(_mark_columns(frame, chart, title, "frame"))


def draw_projection_charts(marks: DataFrame) -> DataFrame:
    """``(chart, marks, links, mean, image)``: one SVG image per chart, with what it shows."""
    return marks.groupBy("chart").applyInPandas(_draw_projection_chart, PROJECTION_CHART_SCHEMA)


def _draw_projection_chart(marks: pd.DataFrame) -> pd.DataFrame:
    row = {"chart": marks["chart"].iloc[0], "links": None, "mean": None}
    if (marks["kind"] == "frame").any():
        row["marks"], row["links"], body = _ring(marks[marks["kind"] == "link"])
    else:
        bars, mean = marks[marks["kind"] == "bar"], marks.loc[marks["kind"] == "mean", "lower"].iloc[0]
        row["marks"], row["mean"] = len(bars), None if pd.isna(mean) else float(mean)
        body = _log_bars(bars.sort_values("lower"), row["mean"])
    row["image"] = _svg(marks["title"].iloc[0], WIDTH, HEIGHT if row["links"] is None else WIDTH, body)
    return pd.DataFrame([row], columns=["chart", "marks", "links", "mean", "image"])


def _log_bars(bars: pd.DataFrame, mean: float | None) -> str:
    """A bar per degree at its place on the axis, its height the logarithm of its frequency."""
    if not len(bars):
        return ""
    most, top = max(float(bars["lower"].max()), 1.0), math.log10(float(bars["freq"].max()) * 2)
    across, up = (WIDTH - 2 * MARGIN) / (most + 1), (HEIGHT - 2 * MARGIN) / top
    base, parts = HEIGHT - MARGIN, []
    for degree, freq in zip(bars["lower"], bars["freq"], strict=True):
        height = math.log10(float(freq) * 2) * up  # twice the frequency, so that a single vertex shows
        parts.append(
            f'<rect class="bar" x="{_number(MARGIN + degree * across)}" y="{_number(base - height)}" '
            f'width="{_number(max(across * 0.9, 0.5))}" height="{_number(height)}" fill="#4a78b0" '
            f'data-degree="{int(degree)}" data-freq="{int(freq)}"/>'
        )
    x = _number(MARGIN + (mean + 0.5) * across)
    parts.append(f'<line class="mean" x1="{x}" y1="{MARGIN}" x2="{x}" y2="{base}" stroke="#d9822b"/>')
    parts.append(f'<text x="{x}" y="{MARGIN - 6}" text-anchor="middle">mean {_number(mean)}</text>')
    parts.append(f'<text x="{MARGIN}" y="{base + 16}" text-anchor="middle">0</text>')
    parts.append(f'<text x="{WIDTH - MARGIN}" y="{base + 16}" text-anchor="middle">{_number(most)}</text>')
    parts.append(f'<text x="{WIDTH / 2}" y="{HEIGHT - 16}" text-anchor="middle">degree (frequency on a log scale)</text>')
    return "".join(parts)


def _ring(links: pd.DataFrame) -> tuple[int, int, str]:
    """All vertices on a circle, a line per pair: ``(vertices, lines, drawing)``."""
    pairs = links[links["dst"].notna()].sort_values(["src", "dst"])
    ids = sorted(set(links["src"]) | set(pairs["dst"]))
    middle, radius = WIDTH / 2, WIDTH / 2 - MARGIN
    turn = 2 * math.pi / max(len(ids), 1)
    at = {v: (_number(middle + radius * math.cos(i * turn)), _number(middle + radius * math.sin(i * turn))) for i, v in enumerate(ids)}
    parts = [
        f'<line class="link" x1="{at[a][0]}" y1="{at[a][1]}" x2="{at[b][0]}" y2="{at[b][1]}" stroke="#999" stroke-opacity="0.3"/>'
        for a, b in zip(pairs["src"], pairs["dst"], strict=True)
    ]
    parts += [f'<circle class="node" cx="{x}" cy="{y}" r="2.5" fill="#d9822b" data-id="{_text(v)}"/>' for v, (x, y) in at.items()]
    return len(ids), len(pairs), "".join(parts)
