"""The network of accounts: who mentions, answers or retweets whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.functions.entities import mention_ids
from feedweave.operators.users import latest_by
from feedweave.session import shared_root

#: Share of its score that an account passes on to those it links to.
PASSED_ON = 0.85
#: Rounds between two checks of the stop rule.
ROUNDS_AT_ONCE = 3


def mentioned(msg: Column) -> Column:
    return F.coalesce(mention_ids(msg), F.array().cast("array<bigint>"))


def account_links(accepted: DataFrame) -> DataFrame:
    """``source`` and ``target`` for each account that a message names, its
    author's own and those of messages without an author included."""
    msg = F.col("msg")
    named = F.concat(mentioned(msg), F.array(
        msg["in_reply_to_user_id_str"].try_cast("bigint"), msg["retweeted_status"]["user"]["id"]))
    return accepted.select(msg["user"]["id"].alias("source"), F.explode(F.array_distinct(named)).alias("target"))


def rank_accounts(accepted: DataFrame, tolerance: float = 0.0008) -> DataFrame:
    """``id``, ``linked_by`` and ``score``, an account's influence (PageRank).

    An account's score is a fixed share for everyone plus what those that
    link to it pass on.  Accounts without links share theirs out to all, which only
    scales all scores alike, so it is left to the end.

    Each round adds what scores pass on one link further.  If that shrinks
    by a factor between ``low`` and ``high`` in every account, it does so in all later
    rounds too: their sum lies between two geometric series.  Rounds stop when
    the series are so close that no score is off by more than ``tolerance`` of itself.
    """
    shared_root(accepted.sparkSession)
    named = account_links(accepted).distinct().checkpoint()
    authors = accepted.select(F.col("msg.user.id").alias("id"))
    ids = authors.unionAll(named.select("target")).where("id IS NOT NULL").distinct()
    links = named.where("source <> target")
    counts = links.groupBy("source").agg((PASSED_ON / F.count("*")).alias("share"))
    links = links.join(counts, "source").checkpoint()
    linked_by = links.groupBy(F.col("target").alias("id")).agg(F.count("*").alias("linked_by"))
    scores = ids.join(linked_by, "id", "left").select(
        "id", F.coalesce("linked_by", F.lit(0)).alias("linked_by"), F.lit(1.0).alias("total"), F.lit(1.0).alias("last"),
        F.lit(None).cast("double").alias("factor"))
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            passed = links.join(scores.where("last > 0").select(F.col("id").alias("source"), "last"), "source").groupBy(
                F.col("target").alias("id")).agg(F.sum(F.col("last") * F.col("share")).alias("new"))
            new = F.coalesce("new", F.lit(0.0))
            scores = scores.join(passed, "id", "left").select(
                "id", "linked_by", (F.col("total") + new).alias("total"), new.alias("last"),
                F.when(F.col("last") > 0, new / F.col("last")).alias("factor"))
        scores = scores.checkpoint()
        low, high, part = scores.agg(F.min("factor"), F.max("factor"), F.max(F.col("last") / F.col("total"))).first()
        if not part:  # no accounts, or nothing left to pass on
            rest = 0.0
            break
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            rest = (least + most) / 2
            if part * (most - least) / 2 <= tolerance / 2:
                break
    final = F.col("total") + rest * F.col("last")
    whole = scores.agg(F.sum(final)).first()[0] or 1.0
    return scores.select("id", "linked_by", (final / whole).alias("score"))


def mention_communities(accepted: DataFrame, rounds: int = 5) -> DataFrame:
    """``id``, ``community`` and ``members`` of all accounts that mention each other.

    Accounts start as their own community.  In each round all of them join, at once, the
    community with the most mentions between them and its members; their own
    counts one more, and the smallest id wins a tie.  Mentions are summed up
    by community before the shuffle, so a very popular account is no hot spot.
    """
    shared_root(accepted.sparkSession)
    msg = F.col("msg")
    posts = accepted.select(msg["id"].alias("id"), "seq", msg["user"]["id"].alias("author"),
                            F.array_distinct(mentioned(msg)).alias("named")).where("id IS NOT NULL")
    last = latest_by(posts, ["id"], ["seq"], ["author", "named"])
    pairs = last.select("author", F.explode("named").alias("named")).where("author <> named")
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("author").alias("id"), F.col("named").alias("neighbour")),
        F.struct(F.col("named").alias("id"), F.col("author").alias("neighbour")))).alias("link"))
    links = both.groupBy("link").agg(F.count("*").alias("weight")).select("link.*", "weight").checkpoint()
    labels = links.select("id", F.col("id").alias("community")).distinct()
    for _ in range(rounds):
        heard = links.join(labels.withColumnRenamed("id", "neighbour"), "neighbour").select("id", "community", "weight")
        votes = heard.unionAll(labels.select("id", "community", F.lit(1).cast("long"))).groupBy("id", "community").agg(
            F.sum("weight").alias("weight"))
        best = F.max(F.struct("weight", (-F.col("community")).alias("first"), "community"))
        labels = votes.groupBy("id").agg(best.alias("best")).select("id", F.col("best.community").alias("community")).checkpoint()
    members = labels.groupBy("community").agg(F.count("*").alias("members"))
    return labels.join(members, "community").select("id", "community", "members")
