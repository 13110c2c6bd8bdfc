"""terrace: sports standings and fan-sentiment analytics on Apache Spark.

The package is organised by what each layer does:

* ``terrace.sources``   readers and writers for match files, game logs, post logs and tables;
* ``terrace.functions`` column expressions (text cleaning, JSON decoding, rounding, time helpers);
* ``terrace.operators`` DataFrame -> DataFrame building blocks (standings, splits, feeds, signals, reports);
* ``terrace.plans``     end-to-end batch jobs that read a folder of tables and return a result;
* ``terrace.streaming`` Structured Streaming jobs over the post log.
"""

__version__ = "0.1.0"
