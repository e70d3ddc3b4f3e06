"""Near-duplicate groups by circulant MinHash and exact Jaccard similarity.

1.  Every text becomes a set of word runs.  Texts with equal sets form one class.
2.  Signatures of the classes are cut into bands; classes that share a band meet in its bucket.
3.  In each bucket one class is compared with all others on their full sets.  This links almost every
    pair of similar texts, if not directly then through others, without making all pairs.  It is the
    class with the lowest hash, so the many buckets of a large group mostly agree on it, and a pair that
    several buckets propose is compared once.
4.  Buckets that still hold unlinked classes are searched completely, in blocks of bounded size: the
    classes outside the bucket's largest group are compared with all the rest.  Only links leave the task.

Two texts at the limit of 0.8 share no band with a probability of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklake.llm.components import connected_components
from risklake.llm.shingles import bands, jaccard_at_least, shingle_set, signature

BANDS = 32
BAND_ROWS = 5
#: Text that one task of the complete search holds from each side.
BLOCK_BYTES = 4 << 20


def signed_texts(docs: DataFrame, shingle: int) -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (equal for equal sets) and ``bands`` of each text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, keys = [], [], []
            for text in batch.column(1):
                runs = shingle_set(text.as_py(), shingle)
                sizes.append(len(runs))
                same.append(int((runs * runs * np.uint64(0x9E3779B97F4A7C15) ^ runs).sum().view(np.int64)) if len(runs) else 0)
                keys.append(bands(signature(runs, BANDS * BAND_ROWS), BAND_ROWS).tolist() if len(runs) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["id", "n_shingles", "same", "bands"])

    return docs.select("id", "text").mapInArrow(sign, "id bigint, n_shingles bigint, same bigint, bands array<bigint>")


def similar(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    @F.arrow_udf("boolean")
    def compare_sets(left: pa.Array, right: pa.Array) -> pa.Array:
        known: dict[str, np.ndarray] = {}

        def runs(text: str) -> np.ndarray:
            if text not in known:
                if len(known) > 64:
                    known.clear()
                known[text] = shingle_set(text, shingle)
            return known[text]

        return pa.array([jaccard_at_least(runs(a.as_py()), runs(b.as_py()), percent) for a, b in zip(left, right)],
                        pa.bool_())

    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .where(compare_sets("text_a", "text_b")).select("a", "b"))


def remaining_links(buckets: DataFrame, labels: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between classes of different groups that share a bucket, after a complete search.

    ``buckets`` has ``key`` and ``id``, ``labels`` ``id`` and ``component``.  Buckets of two were settled by
    the first comparison.  Both sides of a large bucket are split by hash, and each task compares one
    block with another.  A pair is compared only in the first band that it shares.
    """
    members = (buckets.join(labels, "id", "left").join(texts.select("id", F.octet_length("text").alias("bytes")), "id")
               .select("key", "id", "bytes", F.coalesce("component", "id").alias("component")))
    groups = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    largest = F.struct("n", -F.col("component"))
    mixed = (groups.groupBy("key").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum("bytes").alias("all"),
                                       F.max_by("component", largest).alias("main"), F.max_by("bytes", largest).alias("in_main"))
             .where("groups > 1 and n > 2")
             .select("key", "main", F.ceil((F.col("all") - F.col("in_main") + 1) / BLOCK_BYTES).alias("rows"),
                     F.ceil((F.col("all") + 1) / BLOCK_BYTES).alias("columns")))
    placed = members.join(mixed, "key")
    mine = F.xxhash64("id")

    def side(outside: bool) -> DataFrame:
        fixed, free = ("rows", "columns") if outside else ("columns", "rows")
        part = placed.where("component != main") if outside else placed
        return (part.withColumn("free", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(free) - 1)))
                .withColumn("fixed", F.pmod(mine, F.col(fixed)))
                .select("key", "id", "component", F.lit(outside).alias("outside"),
                        F.col("fixed" if outside else "free").alias("row"),
                        F.col("free" if outside else "fixed").alias("column")))

    def search(group: tuple, table: pa.Table) -> pa.Table:
        key, rows = group[0].as_py(), table.to_pylist()
        outer, inner = ([r for r in rows if r["outside"] is o] for o in (True, False))
        links: list[tuple[int, int]] = []
        if outer and inner:
            theirs = np.array([r["bands"] for r in inner])
            sets: dict[int, np.ndarray] = {}
            joined = {r["component"]: r["component"] for r in rows}

            def runs(row: dict) -> np.ndarray:
                if row["id"] not in sets:
                    sets[row["id"]] = shingle_set(row["text"], shingle)
                return sets[row["id"]]

            def root(label: int) -> int:
                while joined[label] != label:
                    label = joined[label]
                return label

            for x in outer:
                shared = theirs == np.array(x["bands"])
                first = shared.argmax(axis=1)
                here = shared.any(axis=1) & (np.array(x["bands"])[first] == key)
                for at in np.flatnonzero(here):
                    y = inner[at]
                    low, high = sorted((x["n_shingles"], y["n_shingles"]))
                    if 100 * low >= percent * high and root(x["component"]) != root(y["component"]) and \
                            jaccard_at_least(runs(x), runs(y), percent):
                        links.append((x["id"], y["id"]))
                        joined[root(x["component"])] = root(y["component"])
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return (side(True).unionByName(side(False)).join(texts, "id")
            .groupBy("key", "row", "column").applyInArrow(search, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``id``, an integer, and ``text``) by similar texts.

    Two texts are linked if their sets of ``shingle``-word runs share at least ``percent`` % of their
    union.  Returns for each row ``id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether that is the row itself).  A text shorter than a run is one run.  A
    text that is null or has no words is linked with nothing.
    """
    signed = signed_texts(docs, shingle).checkpoint()
    equal = ["same", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    banded = classes.select("id", "n_shingles", F.explode("bands").alias("key"))
    drawn = (banded.groupBy("key").agg(F.min_by(F.struct("id", "n_shingles"), F.xxhash64("id")).alias("drawn"),
                                       F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    buckets = banded.join(drawn, "key").checkpoint()
    texts = (docs.select("id", "text").join(buckets.select("id").distinct(), "id")
             .join(classes, "id").select("id", "text", "n_shingles", "bands").dropDuplicates(["id"]).checkpoint())
    small, large = F.least("n_shingles", "drawn.n_shingles"), F.greatest("n_shingles", "drawn.n_shingles")
    pairs = (buckets.where((F.col("id") != F.col("drawn.id")) & (100 * small >= percent * large))
             .select(F.least("id", "drawn.id").alias("a"), F.greatest("id", "drawn.id").alias("b")).distinct())
    links = similar(pairs, texts, shingle, percent).checkpoint()
    labels = connected_components(links)
    more = remaining_links(buckets.select("key", "id"), labels, texts, shingle, percent).checkpoint()
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))
    of_class = (classes.select("id", *equal).join(labels, "id", "left")
                .select(*equal, F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (signed.select("id", *equal).join(of_class, equal, "left")
            .select("id", "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")))
