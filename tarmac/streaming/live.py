"""The live job: airport statistics from a broker's records as they arrive.

Windows are sized from the averaging interval and the replay's speed-up. Each topic has its own
watermark, so a lagging topic loses no data; a record too late for one window still counts in the
windows that are open. The watermark of a topic that falls silent can follow the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.functions.windowing import window_size_seconds
from tarmac.sources.broker import as_messages
from tarmac.sources.stats_table import create_latest_view, create_stats_table
from tarmac.streaming.delay_stats import PER_TOPIC, LiveStats, message_stats_stream, start_stats_stream, wall_clock

VIEW = "flightdelays"


def start_live_stats(
    records: DataFrame,
    folder: str,
    interval: float = 15,
    speedup: float = 1,
    view: str = VIEW,
    every: str = "10 seconds",
    quiet: str | None = None,
    clock: DataFrame | None = None,
    window_table: bool = False,
) -> LiveStats:
    """Start the job on a stream of broker records; it runs until it is stopped.

    Below ``folder`` it appends closed windows to ``stats_table`` (created if absent), sets aside
    unusable records in ``rejected`` and keeps its progress in ``checkpoints``: started again with
    the same folder, it goes on where it stopped. ``view`` is saved over the stats table and always
    shows the newest row of each airport. An unusable ``interval`` (minutes) or ``speedup`` raises
    ValueError before anything is started or written.

    A topic that falls silent holds back all windows, since its watermark stays where it is. With ``quiet``
    (such as "10 minutes"), a topic's watermark is never further than that behind ``clock``: the present
    time, or a stream of times for records that a replay stamps with another. A topic that
    lags by less than ``quiet`` loses nothing.

    With ``window_table`` the rows go to ``window_stats`` instead, with their windows and text keys; rows that
    late records left wrong can be replaced there (``sources.window_table``). There is no view of that table.
    """
    window, slide = window_size_seconds(interval, speedup)
    sizes = {"window_seconds": window, "slide_seconds": slide, "text_keys": window_table}
    if quiet is not None:
        sizes |= {"quiet": quiet, "clock": clock if clock is not None else wall_clock(records.sparkSession)}
    stats, rejected = message_stats_stream(as_messages(records), PER_TOPIC, **sizes)
    table = f"{folder}/{'window_stats' if window_table else 'stats_table'}"
    if not window_table:
        create_stats_table(records.sparkSession, table)
        create_latest_view(records.sparkSession, table, view)
    return start_stats_stream(stats, rejected, table, f"{folder}/rejected", f"{folder}/checkpoints", every=every, window_table=window_table)
