"""Structured Streaming versions of the event jobs.

Every job reads the activity log as a stream of files (one file per daily log
delivery, in arrival order), keeps state bounded by an event-time watermark of
three days (the longest delivery delay of the log), checkpoints its progress,
and writes to an exactly-once sink:

* append-only outputs (de-duplicated events, new facts, ingested lines) use
  the file sink or per-batch folders overwritten on replay;
* aggregates are emitted in ``update`` mode into a keyed result table; each
  micro-batch writes its updated rows under its batch id, and the current
  result is the latest row per key (``keyed_result``).
"""
