"""hyperweave: hypergraph analytics on Spark DataFrames.

A hypergraph here is "groups with members": papers with their authors, orders
with their parts. The package cleans raw records, builds vertex, hyperedge and
incidence tables with content-hash ids, and computes degrees, the pairwise
projection, triangles, clustering coefficients and connected components as
distributed DataFrame jobs that never gather the graph on one machine.
"""

__version__ = "0.1.0"
