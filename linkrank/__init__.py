"""linkrank: link analysis (PageRank with taxation) on Spark DataFrames.

The package turns flight records, raw CSV exports or published adjacency
lists into directed multigraphs, ranks their vertices, prunes dead ends and
reports on convergence and data placement.  Every step is a DataFrame plan
that Catalyst optimises; only scalars (counts, stop decisions) reach the
Spark driver.

Layout:

* ``sources``   -- readers that turn tables and files into edge lists
* ``functions`` -- column expressions shared by the readers and reports
* ``operators`` -- graph building blocks (links, steps, pruning, layout)
* ``plans``     -- the rank loop and the jobs built on it
* ``streaming`` -- Structured Streaming jobs over the flight feed
"""

from linkrank.plans.pagerank import RankRun, pagerank

__all__ = ["RankRun", "pagerank"]
