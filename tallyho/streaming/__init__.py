"""Structured Streaming jobs: running totals, per-record updates, frames and renders.

Every job keeps its progress in a checkpoint folder and writes each micro-batch so that a
replayed batch (after a failure or a restart) overwrites its own earlier output instead of
adding to it. Restarting from the checkpoint therefore neither loses nor repeats input.
"""
