"""quarry: batch analytics and ETL on Spark DataFrames.

Readers and writers for delimited text, JSON, Parquet, Avro, ORC, XML and
SequenceFile; catalog tables; composable filters, joins, aggregates, windows
and top-k operators; and parameterised reports over retail orders, incidents,
area crime, flights, player ratings, stock quotes and text records.

Every report is a function from DataFrames to a DataFrame, so Catalyst sees
the whole plan, prunes columns, pushes filters into the scans and picks the
join strategy.
"""

__version__ = "0.1.0"
