"""Collaborative filtering for a small number of users and a very large number of items.

Each user's interactions are fitted by ridge regression on those of the other users, which has a closed-form
solution in the user Gram matrix (EASE: Steck, WWW 2019). Both fitting and scoring are sharded by item,
whereas matrix factorisation would collect all of a user's items in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

from chartreach.functions.statistics import TIE_DECIMALS
from chartreach.operators.cooccurrence import (
    MAX_BLOCK_ENTRIES,
    PRESENT,
    cross_products,
    build_dense_block,
)
from chartreach.operators.ranking import top_k_per_group
from chartreach.parallelism import block_count
from chartreach.sources.scratch import materialize


def recommend(
    interactions_df: DataFrame,
    k: int,
    reg_param: float = 1.0,
    max_block_entries: int = MAX_BLOCK_ENTRIES,
) -> DataFrame:
    """Return the top ``k`` unseen items for each ``user``, with ``position``, ``item`` and ``score`` columns.

    ``interactions_df`` has one row per ``user`` and ``item`` (both strings), with a positive ``strength``. The score
    is the predicted strength. ``reg_param`` is the L2 penalty, relative to the mean per-user sum of squared strengths.
    """
    interactions_df = materialize(interactions_df, "interactions")
    num_users, num_items = interactions_df.agg(
        approx_count_distinct("user"), approx_count_distinct("item")
    ).first()
    num_shards = block_count(
        interactions_df.sparkSession, num_items, max_block_entries / max(num_users, 1)
    )

    gram_df = cross_products(
        interactions_df, "item", "user", {"product": ("strength", "strength")}
    )
    gram_df = gram_df.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    sharded_df = interactions_df.withColumn(
        "shard", pmod(F.hash("item"), lit(num_shards))
    )

    def score_shard(
        shard_pdf: pd.DataFrame, products_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return _top_unseen_items(shard_pdf, *_fit_weights(products_pdf, reg_param), k)

    cogrouped = sharded_df.groupBy("shard").cogroup(gram_df.groupBy("shard"))
    scored_df = cogrouped.applyInPandas(
        score_shard, "user string, item string, score double"
    )
    return top_k_per_group(scored_df, ["user"], [desc("score"), "item"], k).select(
        "user", "position", "item", "score"
    )


def _fit_weights(
    products_pdf: pd.DataFrame, reg_param: float
) -> tuple[pd.Index, np.ndarray]:
    gram_pdf = products_pdf.pivot(index="a", columns="b", values="product").fillna(0.0)
    penalty = reg_param * np.diag(gram_pdf).mean()
    precision = np.linalg.inv(gram_pdf.to_numpy() + penalty * np.eye(len(gram_pdf)))
    return gram_pdf.index, np.eye(len(gram_pdf)) - precision / np.diag(precision)


def _top_unseen_items(
    shard_pdf: pd.DataFrame, users: pd.Index, weights: np.ndarray, k: int
) -> pd.DataFrame:
    if shard_pdf.empty:
        return pd.DataFrame(columns=["user", "item", "score"])
    item_codes, items = pd.factorize(shard_pdf["item"], sort=True)
    block = build_dense_block(
        shard_pdf,
        item_codes,
        users.get_indexer(shard_pdf["user"]),
        len(users),
        ["strength"],
    )
    scores = np.where(
        block[PRESENT] > 0, -np.inf, (block["strength"] @ weights).round(TIE_DECIMALS)
    )
    item_idx = np.argsort(-scores, axis=0, kind="stable")[:k].ravel()
    user_idx = np.resize(np.arange(len(users)), len(item_idx))
    top_pdf = pd.DataFrame(
        {
            "user": users[user_idx],
            "item": items[item_idx],
            "score": scores[item_idx, user_idx],
        }
    )
    return top_pdf[np.isfinite(top_pdf["score"])]
