"""Structured Streaming versions of the live reports.  Each keeps its state
in a checkpoint folder, so a stopped query resumes where it left off without
losing or double counting rows."""
