"""Structured Streaming jobs: current booking state, daily sales and page-view counts.

The jobs read a table's files as a stream, keep exactly-once progress in a
checkpoint folder, and write results that a replayed micro-batch cannot
duplicate.
"""
