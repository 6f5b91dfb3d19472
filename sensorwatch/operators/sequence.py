"""Ordered per-key sequence operators that stay balanced when one key holds much of the data.

A plain ``Window.partitionBy(city)`` sends every reading of a city to one task, so a city with a
third of all rows would run in a single task. Instead:

1. ``sequence_positions`` numbers each key's rows in order without a per-key task. Rows are
   grouped into (key, time bucket) pieces; the small table of piece sizes is prefix-summed per key,
   and each row's position is its piece's offset plus its row number inside the piece.
2. ``with_lookback`` gives every row the ``lookback`` rows before it. Positions are cut into
   fixed-size chunks, the last ``lookback`` rows of each chunk are copied into the next chunk, and
   windows then run per (key, chunk). Copies are few (``lookback / chunk`` of the rows) and
   dropped afterwards.

Both are exact, whatever the sparsity of the pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
CHUNK = "_chunk"
HOME = "_home"


def sequence_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                       bucket: Column, counts: Sequence[str] = ()) -> DataFrame:
    """Add ``_pos`` (1-based rank of the row within its key, by ``order``) and, for each boolean
    column ``c`` in ``counts``, ``_cum_c``: how many rows up to and including this one have ``c``.

    ``bucket`` must be non-decreasing along ``order`` (e.g. the leading order column truncated);
    it bounds the size of each row-numbering task. Key columns must not be null.
    """
    keys = list(keys)
    df = df.withColumn("_bucket", bucket)
    sizes = [F.count(F.lit(1)).alias("_n")]
    sizes += [F.sum(F.col(c).cast("long")).alias(f"_n_{c}") for c in counts]
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*keys, "_bucket").agg(*sizes)
        .select(
            *keys, "_bucket",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
            *[F.coalesce(F.sum(f"_n_{c}").over(before), F.lit(0)).alias(f"_base_{c}") for c in counts],
        )
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.join(offsets, on=[*keys, "_bucket"], how="inner")
    out = out.withColumn(POS, F.col("_base") + F.row_number().over(within))
    for c in counts:
        out = out.withColumn(f"_cum_{c}", F.col(f"_base_{c}") + F.sum(F.col(c).cast("long")).over(running))
    return out.drop("_base", *[f"_base_{c}" for c in counts])


def with_lookback(df: DataFrame, lookback: int, chunk: int = 1_000_000) -> DataFrame:
    """Prepare rows numbered by ``sequence_positions`` for windows reaching ``lookback`` rows back.

    Adds ``_chunk`` (the window partition) and ``_home`` (the row's own chunk). Run windows over
    ``Window.partitionBy(*keys, "_chunk").orderBy("_pos")`` and then keep ``_chunk == _home``.
    """
    if not 0 < lookback < chunk:
        raise ValueError("lookback must be positive and smaller than chunk")
    home = F.floor((F.col(POS) - 1) / F.lit(chunk))
    tail = ((F.col(POS) - 1) % F.lit(chunk)) >= F.lit(chunk - lookback)
    return df.withColumn(HOME, home).withColumn(
        CHUNK, F.explode(F.when(tail, F.array(home, home + 1)).otherwise(F.array(home)))
    )


def chunk_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, CHUNK).orderBy(POS)


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
                    columns: Sequence[str], chunk: int = 1_000_000) -> DataFrame:
    """Each row with ``prev_<c>``, the value of ``c`` in the row before it within its key."""
    staged = with_lookback(sequence_positions(df, keys, order, bucket), 1, chunk)
    w = chunk_window(keys)
    for c in columns:
        staged = staged.withColumn(f"prev_{c}", F.lag(c).over(w))
    return staged.where(F.col(CHUNK) == F.col(HOME)).drop(CHUNK, HOME, "_bucket")
