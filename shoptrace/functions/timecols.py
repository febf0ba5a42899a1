"""Time arithmetic on timestamps at microsecond precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(ts: Column) -> Column:
    """Microseconds since the Unix epoch."""
    return F.unix_micros(ts.cast("timestamp"))


def diff_micros(end: Column, start: Column) -> Column:
    return micros(end) - micros(start)


def micros_to_ms(us: Column) -> Column:
    return us.cast("double") / F.lit(1000.0)


def epoch_blocks(start_ts: Column, finish_ts: Column, epoch_ms: Column) -> Column:
    """Number of whole epochs in a run: floor(duration / epoch); null when epoch_ms <= 0."""
    dur = diff_micros(finish_ts, start_ts)
    width = epoch_ms * F.lit(1000)
    return F.when(epoch_ms > 0, F.floor(dur / width).cast("bigint"))


def epoch_index(end_ts: Column, start_ts: Column, epoch_ms: Column, blocks: Column) -> Column:
    """1-based epoch of a completion; the partial tail folds into the last block.

    The offset from the run's start is truncated toward zero, so a completion less
    than one epoch before the start lands in epoch 1; earlier ones get null.
    """
    width = epoch_ms * F.lit(1000)
    off = diff_micros(end_ts, start_ts)
    # Integer division truncating toward zero, as for both signs of the offset.
    idx = F.when(off >= 0, F.floor(off / width)).otherwise(-F.floor(-off / width)).cast("bigint")
    idx = F.least(idx, blocks - F.lit(1))
    return F.when((blocks >= 1) & (idx >= 0), (idx + F.lit(1)).cast("int"))
