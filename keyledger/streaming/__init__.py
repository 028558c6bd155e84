"""Continuous forms of the jobs on Structured Streaming.

Each job is a named query with its own checkpoint folder: the checkpoint
holds the read position and the operator state, so a stopped query resumes
where it left off and a new name starts from the earliest record.  Sinks are
either Spark's file sink (exactly once) or ``foreachBatch`` writers that
replace their batch's output on a retry, so replays never duplicate output.
"""
