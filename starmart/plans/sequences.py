"""Frequent orders in which customers move from one product category to the next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored

SEPARATOR = " > "
COUNTS = "start int, category int, n long"


def _next_purchases(owner: np.ndarray, day: np.ndarray, category: np.ndarray, n_customers: int, n_categories: int):
    """Each customer's first moment, and for each category the moment of its next purchase after each moment.

    Moments number the customers' order days, each customer's after a moment before all of them;
    the last number stands for none.
    """
    span = int(day.max()) - int(day.min()) + 2
    before = np.arange(n_customers, dtype=np.int64) * span
    when = before[owner] + (day - day.min()) + 1
    moments = np.unique(np.concatenate([before, when]))
    none, later = len(moments), []
    for c in range(n_categories):
        bought = np.append(np.unique(when[category == c]), n_customers * span)
        following = bought[np.searchsorted(bought, moments, side="right")]
        later.append(np.append(np.where(following // span == moments // span, np.searchsorted(moments, following), none), none))
    return np.searchsorted(moments, before), later


def _extensions(batches: Iterator[pa.RecordBatch], sequences: list[tuple[int, ...]], n_categories: int) -> Iterator[pa.RecordBatch]:
    """How many customers of each batch follow each of the sorted sequences and then buy each category."""
    for batch in batches:
        purchases = batch.column(0)
        if not len(purchases):
            continue
        values, lengths = purchases.flatten(), np.diff(purchases.offsets.to_numpy())
        day, category = (values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        first, later = _next_purchases(np.repeat(np.arange(len(lengths)), lengths), day, category, len(lengths), n_categories)
        none, done, path, found = len(later[0]) - 1, [first], (), []
        for s, sequence in enumerate(sequences):
            # Neighbours share their beginnings, whose moments of completion are kept.
            shared = next((i for i, (a, b) in enumerate(zip(path, sequence)) if a != b), min(len(path), len(sequence)))
            del done[shared + 1:]
            for c in sequence[shared:]:
                reached = later[c][done[-1]]
                done.append(reached[reached < none])
            path = sequence
            found += [(s, c, int(np.count_nonzero(later[c][done[-1]] < none))) for c in range(n_categories)]
        start, c, n = zip(*found)
        yield pa.record_batch([pa.array(start, pa.int32()), pa.array(c, pa.int32()), pa.array(n, pa.int64())], ["start", "category", "n"])


def purchase_sequences(fact: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Sequences of two or more categories that at least ``min_share`` of all customers follow.

    A customer follows a sequence by buying its categories in order, each on a later day than
    the one before, whatever they buy in between.  Returns (sequence, n_customers,
    confidence); confidence is the share of those who followed the sequence without its last
    category.  Lines without a customer, category or date are left out.

    Sequences grow by one category per pass over the customers' order days, and only frequent
    ones are carried on.  A pass shuffles counts alone.  The driver holds the frequent
    sequences, whose number depends on ``min_share`` and not on how many customers there are.
    """
    spark = fact.sparkSession
    bought = fact.select("customer_id", "category", F.to_date("order_date").alias("day")).dropna().distinct()
    bought = stored(bought, "category-days")
    least = min_share * bought.select("customer_id").distinct().count()
    buyers = bought.groupBy("category").agg(F.count_distinct("customer_id").alias("n")).filter(F.col("n") >= least)
    # No frequent sequence holds a category that is not frequent itself.
    single = {r.category: r.n for r in buyers.collect()}
    names = sorted(single)
    found: list[tuple[str, int, float]] = []
    if names:
        codes = spark.createDataFrame(list(enumerate(names)), "code int, category string")
        purchase = F.struct(F.unix_date("day").alias("day"), F.col("code").alias("category"))
        customers = bought.join(F.broadcast(codes), "category").groupBy("customer_id").agg(F.collect_list(purchase).alias("purchases"))
        customers = stored(customers.select("purchases"), "customer-purchases")
    level = {(c,): single[name] for c, name in enumerate(names)}
    while level:
        sequences = sorted(level)
        counted = customers.mapInArrow(lambda batches, s=sequences: _extensions(batches, s, len(names)), COUNTS)
        frequent = counted.groupBy("start", "category").agg(F.sum("n").alias("n")).filter((F.col("n") > 0) & (F.col("n") >= least))
        longer = {(*sequences[r.start], r.category): r.n for r in frequent.collect()}
        found += [(SEPARATOR.join(names[c] for c in s), n, n / level[s[:-1]]) for s, n in longer.items()]
        level = longer
    return spark.createDataFrame(found, "sequence string, n_customers long, confidence double")
