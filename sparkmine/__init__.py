"""sparkmine: text, set, graph, point and rating mining as Spark DataFrame jobs.

Every operator takes and returns DataFrames and is written with the Spark SQL
DataFrame API, so Catalyst prunes columns, pushes filters to the Parquet scan
and plans the shuffles.  Only model-sized values (a few centers, a tag
vocabulary, network weights, scalars) ever reach the Spark driver.
"""

__version__ = "0.1.0"
