"""Training-data operators: packing, deduplication, mixing, search and formatting.

Each module holds one operator with its own general interface over DataFrames
and, where a data folder carries the input, a function of ``(spark, data_dir)``
that applies it to the whole table. Nothing else in the library imports this
package.
"""
