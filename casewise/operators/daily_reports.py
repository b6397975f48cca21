"""Log reports whose lookback window moves from day to day.

Rows are summed once for each calendar day and key; the report of any day is then
added up from the sums of the days in its window. Sums of separate inputs add up too,
so rows may arrive in any order.

There are about as many sums by ticket as log rows, and each counts in a month of reports. Of
these, only the leading keys of every report leave the task that holds a key's days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions import round_half_away
from casewise.operators.log_reports import response_bucket
from casewise.session import materialize

SUMS = ("n", "n_error", "n_warning", "cpu_sum", "cpu_n", "rt_sum", "rt_n")
KEYS = ("log_level", "bucket", "user_agent", "ticket_id")
DAY_SUMS = ("date date, grouping string, key string, n long, n_error long, n_warning long, "
            "cpu_sum double, cpu_n long, rt_sum double, rt_n long")


def day_sums(logs: DataFrame) -> DataFrame:
    """Counts and sums of every day (``grouping`` 'all') and of every value of four columns on that day.

    One scan and one partial aggregate; rows without a time are left out.
    """
    keyed = logs.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("date"), "log_level", response_bucket(F.col("response_time")).alias("bucket"),
        "user_agent", "ticket_id", "cpu", "response_time")
    sets = [["date"], *[["date", k] for k in KEYS]]
    grouped = keyed.groupingSets(sets, "date", *KEYS).agg(
        *[F.grouping(k).alias(f"no_{k}") for k in KEYS],
        F.count("*").alias("n"),
        F.count_if(F.col("log_level") == "ERROR").alias("n_error"),
        F.count_if(F.col("log_level") == "WARNING").alias("n_warning"),
        F.sum(F.col("cpu").cast("double")).alias("cpu_sum"), F.count("cpu").alias("cpu_n"),
        F.sum(F.col("response_time").cast("double")).alias("rt_sum"), F.count("response_time").alias("rt_n"))
    grouping = F.coalesce(*[F.when(F.col(f"no_{k}") == 0, F.lit(k)) for k in KEYS], F.lit("all"))
    key = reduce(lambda rest, k: F.when(F.col(f"no_{k}") == 0, F.col(k)).otherwise(rest), KEYS, F.lit(None).cast("string"))
    return grouped.select("date", grouping.alias("grouping"), key.alias("key"), *SUMS)


def add_day_sums(sums: DataFrame, *by: str) -> DataFrame:
    """Add up sums of the same day and key (or of the columns ``by``)."""
    return sums.groupBy(*(by or ("date", "grouping", "key"))).agg(*[F.sum(c).alias(c) for c in SUMS])


def _mean(total: str, count: str) -> Column:
    return F.coalesce(F.try_divide(total, count), F.lit(0.0))


def _section(rows: DataFrame, section: str, item: Column, metrics: dict[str, Column]) -> DataFrame:
    values = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in metrics.items()])
    return rows.select("report_day", F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(values))


def _leaders_of(report_days: list[dt.date], days: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds, in day sums sorted by key, keys that may be among the ``k`` most frequent of a report.

    Every output row has the whole sums of a key over the window of one report.
    """
    first = min(report_days) - dt.timedelta(days=days)
    last_day = np.array([(d - first).days for d in report_days])

    def leaders(rows: pa.Table) -> pa.RecordBatch:
        key = pc.dictionary_encode(rows["key"].combine_chunks(), null_encoding="encode")
        code, day, n_keys = key.indices.to_numpy(), rows["day"].to_numpy(), len(key.dictionary)

        def in_windows(name: str) -> np.ndarray:
            until = np.zeros((n_keys, last_day.max() + 2), np.int64)
            np.add.at(until, (code, day + 1), rows[name].to_numpy())
            until = until.cumsum(axis=1)
            return until[:, last_day + 1] - until[:, last_day - days]

        n = in_windows("n")
        place = n * n_keys - np.arange(n_keys)[:, None]  # of equally frequent keys, the first in order
        best = np.argpartition(-place, min(k, n_keys) - 1, axis=0)[:k]
        found, report = best.ravel(), np.tile(np.arange(len(report_days)), len(best))
        some = n[found, report] > 0
        found, report = found[some], report[some]
        return pa.record_batch({
            "report_day": pa.array(report_days, pa.date32()).take(pa.array(report)),
            "key": key.dictionary.take(pa.array(found)),
            **{c: in_windows(c)[found, report] for c in ("n", "n_error", "n_warning")}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # rows of the last key, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            codes = pc.dictionary_encode(rows["key"].combine_chunks(), null_encoding="encode").indices.to_numpy()
            cut = int(np.searchsorted(codes, codes[-1])) if len(codes) else 0
            if cut:
                yield leaders(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None and len(rest):
            yield leaders(rest)

    return run


def leading_keys(sums: DataFrame, grouping: str, report_days: list[dt.date], days: int, k: int) -> DataFrame:
    """The ``k`` most frequent keys of a grouping in the window of each report day, with their sums.

    ``sums`` may hold several sums of the same day and key.
    """
    first = min(report_days) - dt.timedelta(days=days)
    rows = (sums.where((F.col("grouping") == grouping) & F.col("date").between(F.lit(first), F.lit(max(report_days))))
            .select("key", F.date_diff("date", F.lit(first)).alias("day"), "n", "n_error", "n_warning")
            .repartition("key").sortWithinPartitions(F.asc_nulls_last("key")))
    found = rows.mapInArrow(_leaders_of(report_days, days, k), "report_day date, key string, n long, n_error long, n_warning long")
    place = F.row_number().over(Window.partitionBy("report_day").orderBy(F.desc("n"), F.asc_nulls_last("key")))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")


def daily_log_reports(sums: DataFrame, report_days: DataFrame, days: int = 30, top_agents: int = 10,
                      top_tickets: int = 20) -> DataFrame:
    """The whole log report of each day in ``report_days`` (column ``report_day``, one row a day, at least one).

    Each covers the dates from ``days`` before it to the day itself. ``sums`` come from
    :func:`day_sums`, of one input or several. A day without any rows in its window has its key figures, all 0.
    """
    dates = [r.report_day for r in report_days.collect()]
    covers = F.explode(F.sequence("date", F.date_add("date", days))).alias("report_day")
    few = materialize(add_day_sums(sums.where(F.col("grouping").isin("all", "log_level", "bucket"))))
    spread = few.select(covers, *few.columns).join(F.broadcast(report_days), "report_day", "left_semi")
    whole = materialize(add_day_sums(spread, "report_day", "grouping", "key"))
    by_date = spread.where("grouping = 'all'")
    kpis = report_days.join(whole.where("grouping = 'all'"), "report_day", "left").fillna(0, [*SUMS])
    count = {"count": F.col("n")}

    day = F.date_format("date", "yyyy-MM-dd")
    parts = [
        _section(kpis, "log_kpis", F.lit(None), {
            "total_logs": F.col("n"), "error_logs": F.col("n_error"), "warning_logs": F.col("n_warning"),
            "avg_cpu": round_half_away(_mean("cpu_sum", "cpu_n")), "avg_response_time": round_half_away(_mean("rt_sum", "rt_n"))}),
        _section(by_date, "cpu_trend", day, {"avg_cpu": _mean("cpu_sum", "cpu_n")}),
        _section(by_date, "response_trend", day, {"avg_response": _mean("rt_sum", "rt_n")}),
        _section(whole.where("grouping = 'log_level'"), "log_levels", F.col("key"), count),
        _section(whole.where("grouping = 'bucket'"), "response_distribution", F.col("key"), count),
        _section(leading_keys(sums, "user_agent", dates, days, top_agents), "top_user_agents", F.col("key"), count),
        _section(leading_keys(sums, "ticket_id", dates, days, top_tickets), "logs_by_ticket", F.col("key"), {
            "log_count": F.col("n"), "error_count": F.col("n_error"), "warning_count": F.col("n_warning")})]
    return reduce(DataFrame.unionByName, parts)
