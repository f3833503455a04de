"""Influence of accounts in the network of who mentions whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.parse import STATUS_COL, is_valid_post, with_status
from postpulse.session import saved

DAMPING = 0.85

#: Scores are final when no score moves by more than this part of itself; what later rounds
#: would add is then a few times this, well under a thousandth.
TOLERANCE = 5e-5


def mention_links(messages: DataFrame) -> DataFrame:
    """How often each account mentions each other account: ``author, mentioned, times``.

    Accounts are screen names, compared exactly; missing names and mentions of
    oneself don't count.
    """
    status = F.col(STATUS_COL)
    posts = with_status(messages, ["Text", "CreatedAt", "User.ScreenName", "UserMentionEntities.ScreenName"]).where(
        is_valid_post(status.getField("Text"), status.getField("CreatedAt")))
    mentions = posts.select(F.col(f"{STATUS_COL}.User.ScreenName").alias("author"),
                            F.explode(f"{STATUS_COL}.UserMentionEntities.ScreenName").alias("mentioned"))
    return mentions.where("author != mentioned").groupBy("author", "mentioned").agg(F.count(F.lit(1)).alias("times"))


def influential_accounts(messages: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of every account that mentions or is mentioned: ``account, mentions, mentioned_by, score``.

    An account hands its score to those it mentions, by number of mentions; one
    that mentions nobody hands it to all accounts alike.  Each round joins the
    links with the scores of the last one and sums them per mentioned account,
    inside the map tasks first, so a popular account costs one row per task.
    """
    links = saved(mention_links(messages), "mention-links")
    given = links.groupBy(F.col("author").alias("account")).agg(F.sum("times").alias("given"))
    received = links.groupBy(F.col("mentioned").alias("account")).agg(
        F.sum("times").alias("mentions"), F.count(F.lit(1)).alias("mentioned_by"))
    accounts = saved(given.join(received, "account", "full").fillna(0), "accounts")
    count = accounts.count()
    scores = accounts.withColumns({"score": F.lit(1.0) / max(count, 1), "change": F.lit(1.0)})
    while True:
        moved, idle = scores.agg(F.max("change"), F.sum(F.when(F.col("given") == 0, F.col("score")))).first()
        if moved is None or moved <= tolerance:
            return scores.select("account", "mentions", "mentioned_by", "score")
        each = scores.where("given > 0").select(F.col("account").alias("author"), (F.col("score") / F.col("given")).alias("each"))
        handed = (links.join(each, "author").groupBy(F.col("mentioned").alias("account"))
                  .agg(F.sum(F.col("times") * F.col("each")).alias("handed")))
        base = (1 - damping + damping * (idle or 0.0)) / count
        new = F.lit(base) + damping * F.coalesce("handed", F.lit(0.0))
        scores = saved(scores.join(handed, "account", "left").select(
            *accounts.columns, new.alias("score"), (F.abs(new - F.col("score")) / new).alias("change")), "scores")
