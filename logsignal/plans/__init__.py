"""Jobs: compositions of sources, operators and sinks over stored tables.

Every job takes a SparkSession and the folder holding the input tables, and
returns a DataFrame; jobs that write tables also take an output folder.
"""
