"""What users do in a session, and what it leads to."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.events import param_value
from quarry.operators.events import click_events
from quarry.operators.sessions import filled, timed
from quarry.session import store

DAY_MS = 86_400_000

#: Operations whose numbers in a session's opening tell how it will go on.
OPERATIONS = ("launch", "view", "click", "search", "add_cart", "pay", "share", "exit")


def frequent_sequences(lines: DataFrame, share: float = 0.1, least: int = 10) -> DataFrame:
    """``sequence, n_ops, n_sessions``: operations that many sessions go through in this order.

    ``lines`` holds click events as JSON lines; a repeated line counts once. A
    sequence occurs in a session whatever happens in between, and is listed if
    that holds for at least ``least`` sessions and the given ``share`` of them.
    Sequences grow one operation at a time, only within the sessions that hold
    their beginning (PrefixSpan). Each session's operations are gathered in one
    row, so sessions must be bounded.
    """
    once = lines.groupBy("value").agg(F.min("line_id").alias("line_id"))
    events = click_events(once, fields=("sid", "op", "ts")).where(filled("sid") & timed() & filled("op") & ~F.col("op").contains(">"))
    in_order = F.array_sort(F.collect_list(F.struct(F.col("ts").cast("bigint"), "line_id", "op")))
    sessions = store(events.groupBy("sid").agg(F.transform(in_order, lambda e: F.array(e["op"])).alias("sequence")), "session_operations")
    n = sessions.count()
    wanted = max(least, math.ceil(share * n - 1e-9))
    if n < wanted:
        return sessions.sparkSession.createDataFrame([], "sequence string, n_ops int, n_sessions bigint")
    search = PrefixSpan(minSupport=(wanted - 0.5) / n, maxPatternLength=(1 << 31) - 1)
    return search.findFrequentSequentialPatterns(sessions.select("sequence")).select(
        F.array_join(F.flatten("sequence"), ">").alias("sequence"), F.size("sequence").alias("n_ops"), F.col("freq").alias("n_sessions")
    )


def purchase_forecast(events: DataFrame, opening_ms: int = 120_000, scored_days: int = 7) -> DataFrame:
    """``sid, score, paid_later``: how likely sessions lead to a payment, judged by their first minutes.

    ``events`` needs ``sid, op, ts, uid`` and ``param``. Sessions that begin in
    the last ``scored_days`` are scored by a logistic regression fitted to all
    earlier ones. It sees only what happened less than ``opening_ms`` after a
    session's begin: how often each operation, how many items, whether the user
    was signed in, and for how long. ``paid_later`` tells whether a payment
    followed. Without earlier sessions every score is one half.
    """
    sku = F.coalesce(param_value(F.col("param"), "sku"), F.lit(""))
    events = store(events.where(filled("sid") & timed()).select("sid", "op", F.col("ts").cast("bigint").alias("ts"), sku.alias("sku"), filled("uid").alias("signed")), "timed_events")
    begins = events.groupBy("sid").agg(F.min("ts").alias("begin"))
    early = F.col("ts") < F.col("begin") + opening_ms
    count = lambda what: F.log1p(F.count(F.when(early & what, F.lit(1))))
    features = {f"n_{op}": count(F.col("op") == op) for op in OPERATIONS} | {
        "n_items": F.log1p(F.count_distinct(F.when(early & (F.col("sku") != ""), F.col("sku")))),
        "signed": F.coalesce(F.max(F.when(early & F.col("signed"), F.lit(1.0))), F.lit(0.0)),
        "lasted": F.max(F.when(early, F.col("ts") - F.col("begin"))) / opening_ms,
    }
    paid = F.coalesce(F.bool_or(~early & (F.col("op") == "pay")), F.lit(False)).alias("paid_later")
    sessions = events.join(begins, "sid").groupBy("sid", "begin").agg(paid, *[value.alias(name) for name, value in features.items()])
    sessions = store(VectorAssembler(inputCols=list(features), outputCol="opening").transform(sessions), "openings")
    last = sessions.agg(F.max("begin")).first()[0] or 0
    scored = F.col("begin") >= last - scored_days * DAY_MS
    earlier = sessions.where(~scored).select("opening", F.col("paid_later").cast("double").alias("label"))
    if earlier.isEmpty():
        return sessions.select("sid", F.lit(0.5).alias("score"), "paid_later")
    model = LogisticRegression(featuresCol="opening", labelCol="label", regParam=0.001).fit(earlier)
    odds = sum((F.col(name) * float(weight) for name, weight in zip(features, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return sessions.where(scored).select("sid", (1 / (1 + F.exp(-odds))).alias("score"), "paid_later")
