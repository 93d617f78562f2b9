"""Query entry points: one ``(spark, folder)`` function per result, over an input snapshot.

If a query's job persists a table, the query runs that job in a temporary warehouse under the
shared scratch directory and reads the result back. The snapshot itself is never modified.
"""
