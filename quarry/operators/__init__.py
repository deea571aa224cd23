"""Table operators: rows, joins, aggregates, windows and ordering.

Each operator is a function ``DataFrame -> DataFrame`` that adds one piece of
semantics on top of a Spark call (tie handling, NULL policy, an output
contract). Where an operation is a single Spark call it is used directly.
"""
