"""Structured Streaming jobs.

Every query has its own checkpoint, so a restart resumes exactly where the last
committed micro-batch ended: file sinks commit through their metadata log and
``foreachBatch`` writers replace their own batch's output on a retry.
"""
