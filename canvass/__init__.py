"""canvass: election-return analytics on Spark.

The package loads precinct-level election returns (wide per-machine tables
and long scraped results), validates and cleans them, builds a star schema
of precincts, candidates, votes and ballots, and answers questions about
rankings, winners, seats, turnout and regional support.

Every operator is a function from DataFrames (or Columns) to a DataFrame
(or Column), so the work runs as Spark jobs and Catalyst plans it.

Layout:

* ``canvass.config``     fixed election rules: region codes, contests, seats
* ``canvass.sources``    readers and writers (Parquet, CSV, landing, catalog)
* ``canvass.functions``  column expressions (names, percentages, labels)
* ``canvass.operators``  DataFrame operators (cleaning, quality, totals, ...)
* ``canvass.plans``      named analyses and batch jobs over a data folder
* ``canvass.streaming``  the streaming upsert of scraped results
"""

__version__ = "0.1.0"
