"""Named analyses and batch jobs over a data folder.

Each public function takes ``(spark, root, ...)``, where ``root`` is a folder
holding the input tables (see ``canvass.sources.tables``), reads what it
needs and returns a lazy DataFrame. Optional parameters default to the
national senate contest and the senate returns.
"""
