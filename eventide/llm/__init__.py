"""Operators for preparing text, page and vector collections for training.

Every module is one operator with its own general interface plus one job
``fn(spark, root)`` that applies it to a whole table. Nothing outside this
package imports it.
"""
