"""Laws between jobs, approximation bounds, determinism and held-out accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logtally.plans import activity, changelog, files, streams, templates, topic
from logtally.plans.inputs import tables, topic_events


def test_counts_sum_to_timed_messages(spark, sf001):
    events = topic_events(tables(spark, sf001))
    timed = events.where(F.col("entry_time").isNotNull()).count()
    total = topic.topic_window_counts(spark, sf001).agg(F.sum("log_count")).first()[0]
    assert total == timed
    hourly = topic.hourly_counts(spark, sf001).agg(F.sum("log_count")).first()[0]
    assert hourly == timed


def test_streamed_plus_late_equals_batch(spark, sf001):
    lost = streams.changelog_vs_recount(spark, sf001)
    assert lost.where("lost < 0").count() == 0
    late = streams.stream_late_data(spark, sf001).count()
    assert (lost.agg(F.sum("lost")).first()[0] or 0) == late
    streamed = streams.stream_totals(spark, sf001).agg(F.sum("log_count")).first()[0]
    batch = topic.topic_window_counts(spark, sf001).agg(F.sum("log_count")).first()[0]
    assert batch - streamed == late


def test_last_changelog_row_equals_stream_totals(spark, sf001):
    log = streams.stream_changelog(spark, sf001)
    last = log.groupBy("start", "end", "center").agg(F.max_by("log_count", "batch").alias("log_count"))
    final = streams.stream_totals(spark, sf001)
    key = lambda df: sorted((r.start, r.center or "", r.log_count) for r in df.collect())
    assert key(last) == key(final)


def test_watermarks_never_decrease(spark, sf001):
    marks = [r.watermark for r in streams.watermark_progress(spark, sf001).orderBy("batch").collect()]
    seen = [m for m in marks if m is not None]
    assert seen == sorted(seen)
    assert marks[0] is None


def test_file_stream_law(spark, sf001):
    backfill = files.backfill_window_totals(spark, sf001).agg(F.sum("log_count")).first()[0]
    streamed = files.file_stream_totals(spark, sf001).agg(F.sum("log_count")).first()[0]
    late = files.file_stream_late_data(spark, sf001).count()
    assert backfill - streamed == late


def test_approximate_jobs_within_bounds(spark, sf001):
    events = topic_events(tables(spark, sf001))
    named = events.where(F.col("center").isNotNull())
    n = named.count()
    exact = {r.center: r["count"] for r in named.groupBy("center").count().collect()}
    top = {r.center: r.approx_count for r in topic.approx_top_centers(spark, sf001).collect()}
    for center, count in exact.items():
        if count >= 0.01 * n:
            assert center in top
        if count < 0.005 * n:
            assert center not in top
    for center, approx in top.items():
        assert abs(approx - exact[center]) <= 0.005 * n

    timed = events.where("entry_time IS NOT NULL AND center IS NOT NULL AND content IS NOT NULL")
    exact_d = {
        (r.center, r.day): r.d
        for r in timed.groupBy("center", F.to_date("entry_time").alias("day"))
        .agg(F.countDistinct("content").alias("d")).collect()
    }
    for r in topic.approx_distinct_contents(spark, sf001).collect():
        want = exact_d[(r.center, r.day)]
        assert abs(r.approx_distinct - want) <= max(1, 0.05 * want)
        assert r.approx_distinct <= r.messages

    lags = timed.where("center IS NOT NULL").select(
        "center", (F.unix_millis("published_at") - F.unix_millis("entry_time")).alias("lag")
    )
    by_center = {}
    for r in lags.collect():
        by_center.setdefault(r.center, []).append(r.lag)
    pct = {r.center: r for r in topic.ingest_lag_percentiles(spark, sf001).collect()}
    all_lags = events.where("entry_time IS NOT NULL AND center IS NOT NULL").select(
        "center", (F.unix_millis("published_at") - F.unix_millis("entry_time")).alias("lag")
    ).collect()
    by_center = {}
    for r in all_lags:
        by_center.setdefault(r.center, []).append(r.lag)
    for center, values in by_center.items():
        values.sort()
        row = pct[center]
        assert row.messages == len(values)
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            rank_lo = sum(v < got for v in values)
            rank_hi = sum(v <= got for v in values)
            target = q * len(values)
            assert rank_lo - 0.01 * len(values) - 1 <= target <= rank_hi + 0.01 * len(values) + 1


def test_top_words_match_brute_force(spark, sf001):
    import regex

    events = topic_events(tables(spark, sf001)).where("logLevel IS NOT NULL AND content IS NOT NULL")
    counts = {}
    for r in events.select("logLevel", "content").collect():
        for w in regex.findall(r"[\p{L}\p{Nd}]+", r.content):
            key = (r.logLevel, w.lower())
            counts[key] = counts.get(key, 0) + 1
    want = {}
    for (level, word), c in counts.items():
        want.setdefault(level, []).append((-c, word))
    got = {}
    for r in topic.top_content_words(spark, sf001).collect():
        got.setdefault(r.logLevel, []).append((r.rank, r.word, r.occurrences))
    for level, items in want.items():
        items.sort()
        expected = [(i + 1, w, -c) for i, (c, w) in enumerate(items[:10])]
        assert sorted(got[level]) == expected


def test_forecast_beats_previous_day_on_held_out_day(spark, sf001):
    counts = topic.topic_window_counts(spark, sf001).where("center IS NOT NULL")
    last_day = counts.agg(F.max(F.to_date("start"))).first()[0]
    train = counts.where(F.to_date("start") < F.lit(last_day) - F.expr("INTERVAL 1 DAY"))
    held = counts.where(F.to_date("start") == F.lit(last_day) - F.expr("INTERVAL 1 DAY"))
    fc = activity.seasonal_forecast(train, days=1)
    truth = held.select("center", "start", "log_count")
    joined = fc.join(truth, ["center", "start"], "left").fillna(0, subset=["log_count"])
    previous = train.select("center", (F.col("start") + F.expr("INTERVAL 1 DAY")).alias("start"),
                            F.col("log_count").alias("prev"))
    scored = joined.join(previous, ["center", "start"], "left").fillna(0, subset=["prev"])
    err = scored.agg(
        F.avg(F.abs(F.col("forecast") - F.col("log_count"))).alias("model"),
        F.avg(F.abs(F.col("prev") - F.col("log_count"))).alias("naive"),
    ).first()
    assert err.model <= err.naive


def test_flat_history_forecasts_a_flat_day(spark):
    """Histories that start and end in the middle of a day, one of them days before the other."""
    starts = [dt.datetime(2025, 3, 5, 21, 50) + dt.timedelta(minutes=10 * i) for i in range(1200)]
    rows = [(s, "Tokyo", 10) for s in starts] + [(s, "London", 4) for s in starts[:300]]
    counts = spark.createDataFrame(rows, "start timestamp, center string, log_count long")
    forecast = activity.seasonal_forecast(counts).collect()
    next_day = (starts[-1] + dt.timedelta(days=1)).date()
    assert len(forecast) == 288 and {r.start.date() for r in forecast} == {next_day}
    assert {(r.center, round(r.forecast, 9)) for r in forecast} == {("Tokyo", 10.0), ("London", 4.0)}


def test_unrelated_messages_keep_their_words(spark):
    # Made-up message contents.
    texts = ["link up on port a", "link down on port b", *(f"{a} {b}" for a, b in zip("abcdefgh", "stuvwxyz")),
             *(f"{a} failed" for a in "abcdefgh"), *(f"{a} {b}" for a in "ijkl" for b in "mnop")]
    found = {r.template for r in templates.mine_templates(spark.createDataFrame([(t,) for t in texts], "content string")).collect()}
    assert {"link up on port a", "link down on port b", "a s", "h z", "<*> failed"} <= found
    assert "<*> <*>" not in found


def test_template_mining_masks_and_merges(spark):
    # Made-up message contents.
    contents = spark.createDataFrame(
        [("disk sda1 is full",), ("disk sdb2 is full",), ("user alice logged in",),
         ("user bob logged in",), ("user carol logged in",), ("single",)],
        "content string",
    )
    got = {r.template: r.messages for r in templates.mine_templates(contents).collect()}
    assert got == {"disk <*> is full": 2, "user <*> logged in": 3}


def test_long_templates_are_compared_in_little_room(spark):
    # Made-up message contents of 600 words that differ in their first, last or a middle word.
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    texts = [" ".join([*words[:at], word, *words[at + 1:], end]) for at, end in ((0, "x"), (300, "y"), (599, "z"))
             for word in ("red", "green", "blue")]
    clusters = templates.with_halves(templates.initial_clusters(spark.createDataFrame([(t,) for t in texts], "content string")))
    places = templates.merging_places(clusters, 3)
    assert sorted(r.i for r in places.collect()) == [0] * 3 + [300] * 3 + [599] * 3
    # No step carries a whole template for each of its words.
    exploded = places._jdf.queryExecution().optimizedPlan().toString().split("Generate posexplode")[0]
    assert "template#" not in exploded
    got = {r.template: r.messages for r in templates.mine_templates(spark.createDataFrame([(t,) for t in texts], "content string")).collect()}
    assert got == {" ".join([*words[:at], "<*>", *words[at + 1:], end]): 3 for at, end in ((0, "x"), (300, "y"), (599, "z"))}


def test_update_stats_and_retries(spark, sf001):
    stats = changelog.changelog_update_stats(spark, sf001).collect()
    total = tables(spark, sf001).total_updates.count()
    assert sum(r.updates for r in stats) == total
    assert all(r.first_offset <= r.last_offset for r in stats)
    retried = changelog.retried_batches(spark, sf001).collect()
    assert all(r.messages > r.distinct_values for r in retried)
