"""Structured Streaming jobs that keep the reports current as files land.

Each report keeps additive totals (counts and exact sums) in Spark's state
store, checkpointed to a shared folder, and rewrites its small result table
after every micro-batch.  No watermark is set, so late rows always count;
the checkpoint's offset log makes a restart resume exactly where the last
committed batch ended, neither losing nor double-counting rows.
"""
