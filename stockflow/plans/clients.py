"""Duplicate client accounts and client segments.

Two accounts match when their e-mails, or their phones, are equal after
trimming surrounding white space and ignoring case and accents (a collation
key, compared by Spark without rewriting the stored text).

``link_duplicate_clients`` groups accounts linked directly or through a chain
of matches.  It never builds the pairs: accounts and match keys form a
bipartite graph, and connected components are found by min-label propagation
(each key takes the smallest label of its accounts, each account the
smallest label of its keys) until no label changes.  Every round is two
grouped aggregations, which are partially aggregated, so a key shared by a
third of all accounts costs one partial row per partition; rounds are
checkpointed to the cluster's checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expr import match_text_key
from stockflow.session import materialize
from stockflow.sources.tables import write_tables

Tables = Mapping[str, DataFrame]


def match_keys(t: Tables) -> DataFrame:
    """(client_id, kind, key): one row per account and non-NULL e-mail or phone key."""
    c = t["client_accounts"]
    email = c.select(F.col("id").alias("client_id"), F.lit("email").alias("kind"),
                     match_text_key("email").alias("key")).where(F.col("key").isNotNull())
    phone = c.select(F.col("id").alias("client_id"), F.lit("phone").alias("kind"),
                     match_text_key("phone").alias("key")).where(F.col("key").isNotNull())
    return email.unionByName(phone).distinct()


def duplicate_client_candidates(t: Tables) -> DataFrame:
    """Pairs of accounts (id_a < id_b) matching on email, phone or both.

    The pairs are the result itself, so each shared key yields the pairs of
    its accounts; keys held by a single account are dropped before the join.
    """
    keys = match_keys(t)
    shared = (keys.groupBy("kind", "key").agg(F.count("*").alias("n"))
              .where(F.col("n") > 1).drop("n"))
    k = keys.join(shared, ["kind", "key"], "left_semi")
    a = k.select("kind", "key", F.col("client_id").alias("id_a"))
    b = k.select("kind", "key", F.col("client_id").alias("id_b"))
    pairs = a.join(b, ["kind", "key"]).where(F.col("id_a") < F.col("id_b"))
    per = pairs.groupBy("id_a", "id_b").agg(F.collect_set("kind").alias("kinds"))
    return per.select("id_a", "id_b",
                      F.when(F.size("kinds") > 1, "both").otherwise(F.col("kinds")[0])
                      .alias("matched_on"))


def link_duplicate_clients(t: Tables) -> DataFrame:
    """Connected components of matching accounts with two or more members."""
    node = ["kind", "key"]
    edges = match_keys(t)
    # Only keys shared by two or more accounts can link anything.
    shared = edges.groupBy(*node).agg(F.count("*").alias("n")).where(F.col("n") > 1).drop("n")
    edges = edges.join(shared, node, "left_semi").checkpoint(eager=True)
    labels = edges.select("client_id").distinct().withColumn("label", F.col("client_id"))
    while True:
        node_label = (edges.join(labels, "client_id")
                      .groupBy(*node).agg(F.min("label").alias("label")))
        new = (edges.join(node_label, node)
               .groupBy("client_id").agg(F.min("label").alias("label"))).checkpoint(eager=True)
        # Taking each label's own label halves the way to the smallest, so a
        # chain of n accounts needs about log2(n) rounds.
        onward = new.select(F.col("client_id").alias("label"), F.col("label").alias("next"))
        new = new.join(onward, "label").select("client_id", F.col("next").alias("label")).checkpoint(eager=True)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "client_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "label").where(F.col("group_size") >= 2)
            .select("client_id", F.col("label").alias("group_id"), "group_size"))


def merge_duplicate_clients(t: Tables, folder: str) -> DataFrame:
    """Merge each group of linked accounts into its smallest id and move the group's orders there.

    The survivor keeps its values; a missing phone, email, description or manager
    comes from the lowest id of the group that has one.  Writes client_accounts,
    order_headers and merged_clients (which account went into which) to ``folder``.
    """
    accounts = t["client_accounts"]
    groups = materialize(link_duplicate_clients(t).select("client_id", "group_id"), f"{folder}/groups")
    merged = groups.where("client_id != group_id").select("client_id", F.col("group_id").alias("merged_into"))
    known = ("phone", "email", "description", "manager_id")
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(f"_{c}") for c in known]
    filled = (accounts.join(groups.withColumnRenamed("client_id", "id"), "id").groupBy("group_id")
              .agg(*first, (F.count("*") - 1).alias("merged_accounts")).withColumnRenamed("group_id", "id"))
    survivors = (accounts.join(merged.select(F.col("client_id").alias("id")), "id", "left_anti").join(filled, "id", "left")
                 .withColumns({c: F.coalesce(c, f"_{c}") for c in known}))
    headers = t["order_headers"]
    moved = headers.join(merged, "client_id", "left").withColumn("client_id", F.coalesce("merged_into", "client_id"))
    write_tables({"client_accounts": survivors.select(accounts.columns), "order_headers": moved.select(headers.columns),
                  "merged_clients": merged}, folder)
    orders = moved.groupBy("client_id").agg(F.count("*").alias("orders"))
    return survivors.withColumnRenamed("id", "client_id").join(orders, "client_id", "left").select(
        "client_id", F.coalesce("merged_accounts", F.lit(0)).alias("merged_accounts"), *known,
        F.coalesce("orders", F.lit(0)).alias("orders"))
