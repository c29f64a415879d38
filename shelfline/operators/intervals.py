"""Point-in-time lookups in a history whose validity periods may overlap or leave gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnotnull

from shelfline.operators.picks import first_per_key
from shelfline.operators.skew import find_hot_keys, salted_join
from shelfline.sources.scratch import materialize

# Keys with at most this many versions are joined directly against all of their versions.
SHORT_HISTORY_THRESHOLD = 48

# Ticks are microseconds since an epoch shifted early enough to keep every timestamp positive.
_TIME_BITS = 61
_EPOCH_OFFSET = 1 << (_TIME_BITS - 1)
_MAX_TICKS = 1 << _TIME_BITS


def lookup_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Look up the ``value_cols`` valid at each distinct ``key`` and ``time_col`` in ``events``.

    A version is valid over ``[effective_start, effective_end)``, and a null end is unbounded. If
    several versions match, the latest start is selected, with ties broken by the highest
    ``value_cols``. Events with no valid version are omitted.

    Joining on the key alone would pair every event of a hot key with each of its versions. Long
    histories are instead indexed as a segment tree over time: each bin keeps only its top-ranked
    version, and each event probes the one bin per level that contains it.
    """
    periods = versions.selectExpr(
        key,
        f"{_to_ticks_sql('effective_start')} AS _opens",
        f"coalesce({_to_ticks_sql('effective_end')}, {_MAX_TICKS}L) AS _closes",
        "effective_start",
        *value_cols,
    ).filter("_opens < _closes")
    hot_keys = find_hot_keys(events.select(key).union(versions.select(key)), [key])
    sort_order = [desc(column) for column in ("effective_start", *value_cols)]

    long_histories = (
        periods.groupBy(key).count().filter(f"count > {short_history_threshold}")
    )
    with_counts = salted_join(periods, long_histories, [key], "left", hot_keys)
    binned_periods = _split_into_time_bins(
        with_counts.withColumn("_is_long", isnotnull("count"))
    )
    bin_key = [key, "_level", "_cell"]
    bins = materialize(
        first_per_key(binned_periods, [*bin_key, "_opens", "_closes"], sort_order)
    )

    levels = bins.select(key, "_level").distinct()
    probes = (
        salted_join(
            events.select(key, time_col).distinct(), levels, [key], hot=hot_keys
        )
        .withColumn("_at", expr(_to_ticks_sql(time_col)))
        .withColumn("_cell", expr("shiftright(_at, _level)"))
    )
    matches = probes.join(bins, bin_key).filter("_opens <= _at AND _at < _closes")
    return first_per_key(matches, [key, time_col], sort_order).select(
        key, time_col, *value_cols
    )


def _split_into_time_bins(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per time bin (``_cell``) of 2^``_level`` microseconds.

    Periods in a short history go into a single bin that spans all time. Other periods are split
    into the largest bins that fit: the first and last fully covered bin at each level, unless a bin
    at the next level covers it. These bins are fully covered, so the period's bounds are discarded.
    """
    levels_sql = f"sequence(if(_is_long, 0, {_TIME_BITS}), {_TIME_BITS})"
    is_maximal_bin = "_first <= _last AND _cell % 2 != _is_last"
    return (
        periods.selectExpr("*", f"explode({levels_sql}) AS _level")
        .selectExpr(
            "*",
            "if(_is_long, -shiftright(-_opens, _level), 0) AS _first",
            "shiftright(_closes, _level) - 1 AS _last",
        )
        .selectExpr("*", "posexplode(array(_first, _last)) AS (_is_last, _cell)")
        .filter(f"if(_is_long, {is_maximal_bin}, _is_last = 0)")
        .selectExpr(
            "* EXCEPT (count, _is_long, _first, _last, _is_last, _opens, _closes)",
            "if(_is_long, 0, _opens) AS _opens",
            f"if(_is_long, {_MAX_TICKS}L, _closes) AS _closes",
        )
    )


def _to_ticks_sql(time_col: str) -> str:
    seconds = f"CAST({time_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(20,6))"
    return f"(CAST({seconds} * 1000000 AS bigint) + {_EPOCH_OFFSET}L)"
