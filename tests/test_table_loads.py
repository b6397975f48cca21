"""Typed warehouse tables under loads: objects that come again, go, or cannot be loaded; failed replacements."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from casewise.operators.ticket_reports import ticket_kpis, ticket_report
from casewise.schemas import SUPPORT_TICKETS

D = dt.datetime


def tickets(spark, *ids, **values):
    """Made-up ticket rows, NULL but for the id and ``values``."""
    rows = spark.createDataFrame([(i,) for i in ids], "ticket_id string")
    for field in SUPPORT_TICKETS.fields[1:]:
        rows = rows.withColumn(field.name, F.lit(values.get(field.name)).cast(field.dataType))
    return rows


def test_ticket_report_holds_counts_beyond_64_bits(spark):
    rows = tickets(spark, "A", "B", num_interactions=9_000_000_000_000_000_000)
    section = ticket_report(rows).sections.where("metric = 'avg_interactions'").first().value
    assert section == ticket_kpis(rows).first().avg_interactions == 9e18
