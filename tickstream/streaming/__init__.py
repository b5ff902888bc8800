"""Structured Streaming versions of the pipeline stages.

Every query here checkpoints its progress, so a stopped query restarts
where it left off without losing or repeating output.  Tests drain them
with ``trigger(availableNow=True)``; production runs use processing-time
triggers.
"""
