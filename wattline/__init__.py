"""wattline: Spark jobs that turn landed energy-statistics data into clean, revisable tables.

The package is a set of plain functions over DataFrames:

* ``sources``   - readers for the landed tables, files, JSON-lines feeds and sheet cells
* ``functions`` - Column expressions (text normalisation, number parsing, time zones, periods)
* ``operators`` - DataFrame operators (vintages, lookups, tagging, validation, cell reshaping)
* ``sinks``     - table writers (append, keyed merge, full reload, partition replace, compaction)
* ``plans``     - end-to-end jobs built from the operators, one function per job
* ``streaming`` - Structured Streaming versions of the load jobs
"""

__version__ = "0.1.0"
