"""Graph building blocks over edge tables ``(keys..., src, dst)``.

``keys`` names columns that split the edges into independent graphs (a month,
a carrier, a route map); every operator works per key, so many graphs are
handled by one distributed plan instead of a driver loop over groups.

Parallel edges and self-loops count: a route weighs as much as its flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _k(keys: Sequence[str]) -> list[str]:
    return list(keys)


def transitions(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The reusable link table: one row per ``(keys..., src, dst)``.

    Columns: ``edges`` (parallel edges on the route), ``out_degree`` (all
    edges leaving ``src``) and ``p = edges / out_degree``.  The route count is
    a partial-then-final aggregate, so a hub holding a large share of the
    edges is collapsed map-side before anything is shuffled.
    """
    k = _k(keys)
    routes = edges.groupBy(*k, "src", "dst").agg(F.count(F.lit(1)).alias("edges"))
    return transitions_from_routes(routes, k)


def transitions_from_counts(routes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Links from stored ``(keys..., src, dst, edges, out_degree)`` rows."""
    k = _k(keys)
    return routes.select(*k, "src", "dst", "edges", "out_degree").withColumn(
        "p", F.col("edges") / F.col("out_degree")
    )


def transitions_from_routes(routes: DataFrame, keys: Sequence[str] = (), count: str = "edges") -> DataFrame:
    """Links from route counts ``(keys..., src, dst, <count>)``.

    The out-degree is an aggregate per source joined back on the source, not
    a window: a window would put every route of a hub into one task, while
    the degree table has one row per source, which adaptive execution
    broadcasts once its measured size allows and otherwise joins with its
    skew handling.
    """
    k = _k(keys)
    counted = routes.select(*k, "src", "dst", F.col(count).cast("bigint").alias("edges"))
    degree = counted.groupBy(*k, "src").agg(F.sum("edges").alias("out_degree"))
    return (
        counted.join(degree, [*k, "src"], "inner")
        .select(*k, "src", "dst", "edges", "out_degree")
        .withColumn("p", F.col("edges") / F.col("out_degree"))
    )


def adjacency(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per source: ``dsts`` with a repeat per parallel edge, sorted, and ``out_degree``."""
    return lists_from_routes(route_counts(edges, keys), keys)


def lists_from_routes(routes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adjacency lists from route counts; only one row per route is shuffled."""
    k = _k(keys)
    listed = routes.groupBy(*k, "src").agg(
        F.sort_array(F.collect_list(F.struct("dst", "edges"))).alias("routes"), F.sum("edges").alias("out_degree")
    )
    repeated = F.transform("routes", lambda r: F.array_repeat(r["dst"], r["edges"].cast("int")))
    return listed.select(*k, "src", F.flatten(repeated).alias("dsts"), "out_degree")


def edges_from_adjacency(adj: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode ``(keys..., src, dsts)`` back into edges; null elements dropped."""
    k = _k(keys)
    return adj.select(*k, "src", F.explode("dsts").alias("dst")).where(F.col("dst").isNotNull())


def source_vertices(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct sources with their out-edge count: ``(keys..., id, out_edges)``."""
    k = _k(keys)
    return edges.groupBy(*k, F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_edges"))


def seeds_from_links(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct sources of a link table, ``(keys..., id)``."""
    k = _k(keys)
    return links.select(*k, F.col("src").alias("id")).distinct()


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row: ``n_sources, n_vertices, n_edges, n_dest_only``."""
    return degrees(edges).agg(
        F.count_if(F.col("out_edges") > 0).alias("n_sources"),
        F.count(F.lit(1)).alias("n_vertices"),
        F.coalesce(F.sum("out_edges"), F.lit(0)).cast("bigint").alias("n_edges"),
        F.count_if(F.col("out_edges") == 0).alias("n_dest_only"),
    )


def degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Edges out of and into every vertex: ``(keys..., id, out_edges, in_edges)``.

    The edges are read once and counted per route first; each route then
    counts for both of its ends.
    """
    k = _k(keys)
    none = F.lit(0).cast("bigint")
    ends = F.array(
        F.struct(F.col("src").alias("id"), F.col("edges").alias("out_edges"), none.alias("in_edges")),
        F.struct(F.col("dst").alias("id"), none.alias("out_edges"), F.col("edges").alias("in_edges")),
    )
    counted = route_counts(edges, k).select(*k, F.inline(ends)).groupBy(*k, "id")
    return counted.agg(F.sum("out_edges").alias("out_edges"), F.sum("in_edges").alias("in_edges"))


def dead_ends(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Destinations that are never a source: ``(keys..., id, in_edges)``.

    A self-loop makes its vertex a source.
    """
    return degrees(edges, keys).where("out_edges = 0").drop("out_edges")


def degree_distribution(edges: DataFrame) -> DataFrame:
    """How many vertices have each out- and in-degree (0 included).

    One row per degree value that occurs: ``degree, out_vertices, in_vertices``.
    """
    counted = degrees(edges).select(
        F.explode(
            F.array(
                F.struct(F.col("out_edges").alias("degree"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("in_edges").alias("degree"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("x")
    )
    return counted.groupBy(F.col("x.degree").alias("degree")).agg(
        F.sum("x.o").cast("bigint").alias("out_vertices"),
        F.sum("x.i").cast("bigint").alias("in_vertices"),
    )


def remove_vertices(edges: DataFrame, ids: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Delete every edge that starts or ends at one of ``ids`` ``(keys..., id)``."""
    k = _k(keys)
    gone = ids.select(*k, "id")
    by_src = edges.join(gone.withColumnRenamed("id", "src"), [*k, "src"], "left_anti")
    return by_src.join(gone.withColumnRenamed("id", "dst"), [*k, "dst"], "left_anti")


def route_counts(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., src, dst, edges)``: parallel edges per route."""
    return edges.groupBy(*_k(keys), "src", "dst").agg(F.count(F.lit(1)).alias("edges"))
