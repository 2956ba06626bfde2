"""Operators that prepare language-model training data from tables of documents.

Each module holds one operator with its own interface (column names and
parameters are arguments) and one query ``(spark, data_dir) -> DataFrame``
that applies it to a whole table.  Nothing else in the library imports this
package.
"""
