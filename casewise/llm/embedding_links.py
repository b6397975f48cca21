"""Near-duplicate embeddings: short binary codes find candidates, the vectors decide.

Iterative quantisation learns, on a bounded sample, the rotation under which the
signs of the rotated vectors are good binary codes. Codes are cut into chunks,
each with its own lookup table; two vectors are candidates if they differ in at
most two bits of some chunk and in few bits altogether. How many bits near
vectors differ in depends on the data: the closer all vectors lie to their mean,
the more. So pairs at the least cosine are made from the sample, and codes under
further rotations are added until these pairs are found. Every candidate pair is
then decided by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.grouping import connected_groups, spread_join
from casewise.session import materialize
from casewise.sources.tables import read_table

LEAST_COSINE = 0.95
# The rotation is learned from at most this many distinct vectors, the first by a hash of their ids.
SAMPLE_VECTORS = 20_000
ROUNDS = 50
CODE_BITS = 64
CHUNKS = 4
# Codes are added until at most this share of the pairs made at the least cosine is missed.
MOST_MISSED = 0.001
TRIAL_PAIRS = 20_000
# Candidates may differ in this many bits more than any of these pairs.
SPARE_BITS = 4
# Where more codes would be needed, most vectors are near each other and all pairs are compared, in blocks.
MAX_CODES = 12
BLOCK_VECTORS = 2_000


def learn_rotation(vectors: np.ndarray, bits: int = CODE_BITS, rounds: int = ROUNDS,
                   seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (one column per bit) by iterative quantisation of the rows' directions."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    centred = unit - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    reduced = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        codes = np.where(reduced @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ reduced)
        rotation = (left @ right).T
    return mean, axes @ rotation


def _codes(unit: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    signs = np.zeros((len(unit), 64), np.uint8)
    signs[:, :projection.shape[1]] = (unit - mean) @ projection >= 0
    return np.packbits(signs, axis=1, bitorder="little").view(np.int64)[:, 0]


def _pairs_at(cosine: float, vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors at this cosine: a vector, and the same turned towards another one."""
    draw = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    one, other = unit[draw.integers(0, len(unit), (2, TRIAL_PAIRS))]
    across = other - (one * other).sum(axis=1, keepdims=True) * one
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-9)
    return one, cosine * one + np.sqrt(max(0.0, 1 - cosine ** 2)) * across


def learn_codes(vectors: np.ndarray, least_cosine: float) -> list[tuple[np.ndarray, np.ndarray, int]] | None:
    """Mean, projection and most differing bits of each code needed to find pairs at ``least_cosine``.

    None if :data:`MAX_CODES` are too few.
    """
    one, other = _pairs_at(least_cosine, vectors)
    missed, found = np.ones(len(one), bool), []
    while missed.mean() > MOST_MISSED:
        if len(found) == MAX_CODES:
            return None
        mean, projection = learn_rotation(vectors, seed=len(found))
        differing = (_codes(one, mean, projection) ^ _codes(other, mean, projection)).view(np.uint64)
        width = -(-projection.shape[1] // CHUNKS)
        for chunk in range(CHUNKS):
            here = differing >> np.uint64(chunk * width) & np.uint64((1 << width) - 1)
            missed &= np.bitwise_count(here) > 2
        found.append((mean, projection, int(np.bitwise_count(differing).max()) + SPARE_BITS))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _lookup_rows(vectors: DataFrame, mean: np.ndarray, projection: np.ndarray) -> DataFrame:
    """For each vector and chunk the chunk's value and those one bit away: (chunk, value, code, id)."""
    bits = projection.shape[1]
    width = -(-bits // CHUNKS)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, values = batch.column(0).to_numpy(), _matrix(batch.column(1))
            values /= np.linalg.norm(values, axis=1, keepdims=True)
            codes = _codes(values, mean, projection)
            flips = np.concatenate(([0], 1 << np.arange(width)))
            for chunk in range(CHUNKS):
                own = codes.view(np.uint64) >> np.uint64(chunk * width) & np.uint64((1 << width) - 1)
                near = (own.astype(np.int64)[:, None] ^ flips).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(near), chunk, np.int32)), pa.array(near),
                     pa.array(np.repeat(codes, len(flips))), pa.array(np.repeat(ids, len(flips)))],
                    ["chunk", "value", "code", "id"])

    return vectors.select("id", "vector").mapInArrow(coded, "chunk int, value long, code long, id long")


def _candidates(lookup: DataFrame, bits: int, most: int) -> DataFrame:
    """Pairs ``a`` < ``b`` within two bits in some chunk and ``most`` in all, each once."""
    width = -(-bits // CHUNKS)
    left = lookup.withColumnsRenamed({"id": "a", "code": "code_a"})
    right = lookup.withColumnsRenamed({"id": "b", "code": "code_b"})
    differing = F.col("code_a").bitwiseXOR(F.col("code_b"))
    in_chunk = lambda column, at: F.call_function("shiftrightunsigned", column, at * width).bitwiseAND(F.lit((1 << width) - 1))
    earlier = F.lit(False)
    for at in range(CHUNKS - 1):
        earlier = earlier | ((F.col("chunk") > at) & (F.bit_count(in_chunk(differing, F.lit(at))) <= 2))
    here, own = in_chunk(differing, F.col("chunk")), in_chunk(F.col("code_a"), F.col("chunk"))
    # Two values up to two bits apart share several neighbours; the pair counts at one of them. Equal values share all:
    # there the ids choose, so that the pairs of a large group of near vectors come from many tasks, not from one.
    place = F.pmod(F.xxhash64("a", "b"), F.lit(width + 1)).cast("int")
    chosen = F.call_function("shiftleft", F.lit(1).cast("long"), place).bitwiseAND(F.lit((1 << width) - 1))
    meeting = (F.when(here == 0, own.bitwiseXOR(chosen))
               .when(F.bit_count(here) == 2, own.bitwiseXOR(here.bitwiseAND(-here))).otherwise(own))
    return (left.join(right, ["chunk", "value"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= most)
                   & ~earlier & (F.col("value") == meeting))
            .select("a", "b"))


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1))


def _compare_all(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """The result of :func:`similar_vectors` from all pairs, one task for each two blocks of vectors."""
    blocks = -(-vectors.count() // BLOCK_VECTORS)
    placed = (vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("own"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .select("id", "vector", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compared(table: pa.Table) -> pa.Table:
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        values = _matrix(table["vector"].combine_chunks())
        unit = values / np.linalg.norm(values, axis=1, keepdims=True)
        low, high = np.flatnonzero(own == table["low"][0].as_py()), np.flatnonzero(own == table["high"][0].as_py())
        i, j = np.nonzero(unit[low] @ unit[high].T >= least_cosine - 1e-9)
        i, j = low[i], high[j]
        once = (ids[i] < ids[j]) | (own[i] != own[j])
        i, j = i[once], j[once]
        cosine = np.concatenate([np.empty(0)] + [_cosines(values[i[at:at + 10_000]], values[j[at:at + 10_000]])
                                                 for at in range(0, len(i), 10_000)])
        return pa.table({"a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j]),
                         "cosine": cosine}).filter(pa.array(cosine >= least_cosine))

    return placed.groupBy("low", "high").applyInArrow(compared, "a long, b long, cosine double")


def similar_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Pairs ``a`` < ``b`` of ids with a cosine of at least ``least_cosine``, in double precision.

    ``vectors`` has ``id`` (long, unique) and ``vector``, all usable and of one length.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "a long, b long, cosine double")
    codes = learn_codes(_matrix(sample.column(0).combine_chunks()), least_cosine)
    if codes is None:
        return _compare_all(vectors, least_cosine)
    pairs = reduce(DataFrame.union, [_candidates(_lookup_rows(vectors, mean, projection), projection.shape[1], most)
                                     for mean, projection, most in codes])
    pairs = pairs.distinct() if len(codes) > 1 else pairs
    side = lambda name: vectors.select(F.col("id").alias(name), F.col("vector").alias(f"vector_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "vector_a", "vector_b")

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = _matrix(batch.column(2)), _matrix(batch.column(3))
            cosine = _cosines(left, right)
            near = pa.array(cosine >= least_cosine)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cosine)],
                                             ["a", "b", "cosine"]).filter(near)

    return both.mapInArrow(decided, "a long, b long, cosine double")


def embedding_groups(rows: DataFrame, vector: str = "embedding", key: str = "vec_id",
                     least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Number of links and group of each vector.

    Returns ``key``, ``n_links`` (other rows at ``least_cosine`` or more) and
    ``group`` (the smallest key reachable over links, its own included). Equal
    vectors are compared once and counted as often as they occur. Vectors that
    are null, empty or zero, or hold a null, NaN or infinite component link with
    nothing, and others only with vectors of their length.
    """
    own = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    usable = own.where(_is_usable(F.col("vector")))
    distinct = materialize(usable.groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("copies")))
    lengths = [r.n for r in distinct.groupBy(F.size("vector").alias("n")).count().where("count > 1").collect()]
    none = rows.sparkSession.createDataFrame([], "a long, b long")
    links = materialize(reduce(DataFrame.union, [
        similar_vectors(distinct.where(F.size("vector") == n), least_cosine).select("a", "b") for n in lengths] or [none]))
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("e"))
    copies = distinct.select(F.col("id").alias("other"), "copies")
    linked = ends.select("e.*").join(copies, "other").groupBy("id").agg(F.sum("copies").alias("others"))
    groups = connected_groups(links).withColumnRenamed("item", "id")
    classes = distinct.join(linked, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("group", "id").alias("group"))
    return spread_join(own, classes, "vector", "key").select(
        "key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "key").alias("group"))


def run_embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings; the smallest id of each group is kept."""
    groups = embedding_groups(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return groups.select(F.col("key").alias("vec_id"), "n_links", F.col("group").alias("component_id"),
                         (F.col("key") == F.col("group")).alias("kept"))
