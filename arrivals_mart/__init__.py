"""Travel-arrival warehouse on Spark.

Builds a Parquet star schema (one arrivals fact, a states dimension and a
temperature dimension) from raw arrival records, city demographics and monthly
state temperatures, gates it with data-quality checks and answers analytical
questions over it. Every step is a DataFrame function; the `jobs` module wires
them to input folders.
"""

__version__ = "0.1.0"
