"""Structured Streaming jobs over landed feed replies and stored readings.

Every stream keeps its progress in a Spark checkpoint folder and writes each
micro-batch under its own epoch number, so a batch replayed after a restart
overwrites exactly what it wrote before: restarts neither lose nor repeat
rows.
"""
