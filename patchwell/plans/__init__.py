"""Whole runs: classify, apply, snapshot and report a batch, one file or many in order."""
