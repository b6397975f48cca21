"""Edge cases of raw log cleaning, on small uploads built here.

All log text below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from casewise.operators import log_records as lr
from casewise.plans.log_cleaning import clean_log_files
from casewise.schemas import LOG_UPLOADS


def record(ts="2025-07-03 08:30:12", level="INFO", ticket="TCK00000042", rt="640", cpu="31.25",
           error="false", msg=" handled", trace="t1", ip="10.0.0.7", sep="\n"):
    return sep.join([
        f"{ts} [{level}] app.support.Service - TicketID={ticket} SessionID=sess_{ticket}",
        f"IP={ip} | ResponseTime={rt}ms | CPU={cpu}% | EventType=ticket_view | Error={error}",
        'UserAgent="client/6"',
        f'Message="{msg}"',
        'Debug="ok ✓"',
        f"TraceID={trace}",
    ])


def uploads(spark, *files):
    """files: (file_id, key, uploaded_at, content)."""
    return spark.createDataFrame(list(files), LOG_UPLOADS)


T0 = dt.datetime(2025, 7, 4, 1, 0)
KEY = "support-logs/raw/host-1/support_logs_2025-07-03.log"


def cleaned(spark, *files):
    return clean_log_files(uploads(spark, *files)).collect()


def test_separator_inside_message_destroys_that_record(spark):
    text = record(msg="a --- b") + "\n---\n" + record(trace="t2", rt="700")
    rows = cleaned(spark, (1, KEY, T0, text))
    assert [r.response_time for r in rows] == [700]


def test_crlf_no_final_separator_and_junk_before_timestamp(spark):
    text = "﻿" + "junk! " + record(sep="\r\n") + "\r\n---\r\n" + record(rt="5", trace="x", sep="\r\n")
    rows = sorted(cleaned(spark, (1, KEY, T0, text)), key=lambda r: r.response_time)
    assert [r.response_time for r in rows] == [5, 640]
    assert rows[0].debug == "ok ✓" and rows[0].message == " handled"


def test_unreadable_cpu_drops_only_that_record_and_empty_file_is_typed_empty(spark):
    text = record(cpu="41.2.7") + "\n---\n" + record(rt="1", trace="b")
    assert [r.response_time for r in cleaned(spark, (1, KEY, T0, text))] == [1]
    empty = clean_log_files(uploads(spark, (2, KEY, T0, "")))
    assert empty.count() == 0
    assert empty.schema["timestamp"].dataType.simpleString() == "timestamp_ntz"


def test_error_flag_and_impossible_date(spark):
    text = "\n---\n".join([
        record(error="TRUE", trace="1", rt="1"),
        record(error="yes", trace="2", rt="2"),
        record(ts="2024-02-30 00:00:00", trace="3", rt="3"),
    ])
    rows = {r.response_time: r for r in cleaned(spark, (1, KEY, T0, text))}
    assert rows[1].error is True
    assert rows[2].error is None
    assert rows[3].timestamp is None


def test_level_repair_is_exact(spark):
    text = "\n---\n".join([record(level="INF0", rt="1"), record(level="info", rt="2"),
                           record(level="warnING", rt="3"), record(level="Warning", rt="4")])
    rows = {r.response_time: r.log_level for r in cleaned(spark, (1, KEY, T0, text))}
    assert rows == {1: "INFO", 2: "info", 3: "WARNING", 4: "Warning"}


def test_negative_times_dropped_and_boundaries_kept(spark):
    text = "\n---\n".join(record(rt=str(v), trace=str(i)) for i, v in enumerate([-1, 0, 499, 500, 1500]))
    assert sorted(r.response_time for r in cleaned(spark, (1, KEY, T0, text))) == [0, 499, 500, 1500]


def test_copies_collapse_within_a_file_not_across_files(spark):
    one = record(level="INF0", trace="a") + "\n---\n" + record(level="INFO", trace="b")
    other_key = "support-logs/raw/host-1/support_logs_2025-07-04.log"
    rows = cleaned(spark, (1, KEY, T0, one), (2, other_key, T0, record(trace="c")))
    assert sorted(r.source_file for r in rows) == sorted([KEY, other_key])


def test_latest_upload_of_a_key_wins(spark):
    later = T0 + dt.timedelta(days=3)
    rows = cleaned(spark, (1, KEY, T0, record(rt="1")), (2, KEY, later, record(rt="2")),
                   (3, KEY, later, record(rt="3")))
    assert [r.response_time for r in rows] == [3]


def test_empty_ip_stays_empty_text(spark):
    rows = cleaned(spark, (1, KEY, T0, record(ip="")))
    assert rows[0].ip == ""


def test_split_numbers_pieces_after_dropping_empty_ones(spark):
    df = uploads(spark, (1, KEY, T0, "---\n  \n---a\r\n---\n\t---b"))
    rows = lr.split_records(df, keep=["file_id"]).collect()
    assert [(r.piece_no, r.record) for r in rows] == [(1, "a"), (2, "b")]


def test_audit_law_holds(spark):
    text = "\n---\n".join([record(trace="1"), record(trace="2"), record(rt="-5"), "garbage",
                           record(cpu="1.2.3")])
    df = uploads(spark, (1, KEY, T0, text), (2, "support-logs/raw/h/support_logs_2025-07-05.log", T0, ""))
    rows = {r.source_file: r for r in lr.log_cleaning_audit(df).collect()}
    a = rows[KEY]
    assert (a.raw_records, a.malformed, a.negative, a.duplicates, a.kept) == (5, 2, 1, 1, 1)
    e = rows["support-logs/raw/h/support_logs_2025-07-05.log"]
    assert (e.raw_records, e.malformed, e.negative, e.duplicates, e.kept) == (0, 0, 0, 0, 0)


def test_single_pass_parse_equals_per_field_extraction(spark):
    from pyspark.sql import functions as F
    text = "\n---\n".join([record(), record(ip="", msg="x | y"), "pre " + record(sep="\r\n")])
    pieces = uploads(spark, (1, KEY, T0, text)).select(
        F.explode(lr.record_pieces(F.col("content"))).alias("record"))
    fast = lr.parse_log_records(pieces).collect()
    slow = pieces.where(lr.matches_record()).select(
        *[F.regexp_extract("record", lr.LOG_RECORD_PATTERN, i + 1).alias(n)
          for i, n in enumerate(lr.RECORD_FIELDS)]).collect()
    assert [tuple(r) for r in fast] == [tuple(r) for r in slow]


def test_split_matches_a_plain_python_split_on_random_texts(spark):
    import random
    from casewise.functions import WHITESPACE
    rng = random.Random(5)
    alphabet = ["a", "-", "--", "---", "x y", "é", "支", "\r\n", "\n"] + list(WHITESPACE)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(i, KEY, T0, t) for i, t in enumerate(texts)], LOG_UPLOADS)
    got = {}
    for r in lr.split_records(df, keep=["file_id"]).collect():
        got.setdefault(r.file_id, []).append((r.piece_no, r.record))
    for i, t in enumerate(texts):
        pieces = [p.strip(WHITESPACE) for p in t.split("---")]
        expect = [(n + 1, p) for n, p in enumerate(q for q in pieces if q)]
        assert sorted(got.get(i, [])) == expect, repr(t)


def test_record_grammar_agrees_with_a_python_regex_search(spark):
    import random
    import re
    from pyspark.sql import functions as F
    # Python's str patterns are Unicode-aware and '.' stops only at '\n', as the Spark pattern's flags ask.
    pattern = re.compile(lr.LOG_RECORD_PATTERN[len("(?Ud)"):])
    rng = random.Random(9)
    parts = ["a", "Z", "7", " ", "|", " | ", '"', "=", "é", "支", "\r", "\xa0", "-", ".", "ms", "%", "_"]

    def noise(n):
        return "".join(rng.choice(parts) for _ in range(rng.randrange(0, n)))

    texts = []
    for _ in range(400):
        rec = record(ts=rng.choice(["2025-07-03 08:30:12", "2025-7-03 08:30:12", "٢٠٢٥-07-03 08:30:12"]),
                     level=rng.choice(["INFO", "INF0", "in fo", "W_1"]), rt=rng.choice(["5", "-5", "5.5", ""]),
                     cpu=rng.choice(["1.2", "1.2.3", ".", "x"]), error=rng.choice(["true", "No", "", "é"]),
                     msg=noise(12), ip=noise(6), sep=rng.choice(["\n", "\r\n", " \n", "\n\n"]))
        texts.append(noise(4) + rec + noise(4))
    df = spark.createDataFrame([(t,) for t in texts], "record string")
    got = {r.record: tuple(r)[1:] for r in df.select("record", *lr.record_fields(F.col("record")))
           .where(lr.matches_record()).collect()}
    for t in texts:
        m = pattern.search(t)
        if m is None:
            assert t not in got, repr(t)
        else:
            assert got[t] == m.groups(), repr(t)


def test_records_arriving_one_per_row_clean_like_whole_files(spark):
    from pyspark.sql import functions as F
    text = "\n---\n".join([record(level="INF0", trace="a"), record(level="INFO", trace="b"), record(rt="-2"),
                           record(cpu="1.2.3"), record(rt="7", error="TRUE")])
    df = uploads(spark, (1, KEY, T0, text))
    rows = df.select(F.col("object_key").alias("source_file"),
                     F.explode(lr.record_pieces(F.col("content"))).alias("record"))
    per_row = lr.clean_log_records(lr.parse_log_records(rows))
    whole = lr.clean_logs(df)
    assert sorted(map(tuple, per_row.collect())) == sorted(map(tuple, whole.collect()))
    assert per_row.count() == 2


def _python_clean(key, text):
    """Brute-force cleaning of one file in plain Python, for comparison."""
    import re
    pattern = re.compile(lr.LOG_RECORD_PATTERN[len("(?Ud)"):])
    from casewise.functions import WHITESPACE
    out = set()
    for piece in text.split("---"):
        piece = piece.strip(WHITESPACE)
        m = pattern.search(piece) if piece else None
        if not m:
            continue
        g = list(m.groups())
        try:
            rt = int(g[6])
            cpu = float(g[7]) if re.fullmatch(r"[0-9]*\.?[0-9]*", g[7]) and g[7] not in ("", ".") else None
        except ValueError:
            continue
        if cpu is None or rt < 0:
            continue
        try:
            ts = dt.datetime.strptime(g[0], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ts = None
        err = {"true": True, "false": False}.get(g[9].lower())
        level = lr.LOG_LEVEL_REPAIRS.get(g[1], g[1])
        out.add((key, ts, level, g[2], g[3], g[4], g[5], rt, cpu, g[8], err, g[10], g[11], g[12]))
    return out


def test_cleaning_matches_a_brute_force_python_cleaning(spark):
    import random
    rng = random.Random(13)
    files = []
    for f in range(12):
        recs = []
        for i in range(rng.randrange(0, 60)):
            r = record(ts=rng.choice(["2025-07-03 08:30:12", "2025-07-03 09:00:00", "2025-02-30 01:00:00"]),
                       level=rng.choice(["INFO", "INF0", "DEBG", "warnING", "Warning", "EROR"]),
                       rt=rng.choice(["0", "499", "1500", "-3", "12"]), cpu=rng.choice(["1.5", "1.50", "3", "1.2.3"]),
                       error=rng.choice(["true", "FALSE", "maybe"]), msg=rng.choice([" a", " b | c", ' "q"']),
                       trace=str(rng.randrange(3)), sep=rng.choice(["\n", "\r\n"]))
            recs.append(r if rng.random() > 0.05 else r.replace("IP=", "IPX="))
        files.append((f, f"support-logs/raw/h/f{f}.log", T0, "\n---\n".join(recs)))
    got = {tuple(r) for r in clean_log_files(uploads(spark, *files)).collect()}
    expect = set().union(*[_python_clean(k, t) for _, k, _, t in files])
    assert got == expect
    assert len(clean_log_files(uploads(spark, *files)).collect()) == len(got)
