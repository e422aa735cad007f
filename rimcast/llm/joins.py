"""Join strategies for very large tables and skewed join keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.columns import unique_column_name
from rimcast.runtime import materialize

# Session config key for the maximum size, in bytes, of a table that may be broadcast.
BROADCAST_LIMIT_KEY = "spark.rimcast.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

# Each Bloom filter block is a row of two 64-bit integers: the block index and its bitmask.
_BYTES_PER_BLOCK = 16
_HASHES_PER_BLOCK = 2
_BITS_PER_HASH = 4


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a size-based hint for joining it to a much larger table.

    If it fits the broadcast limit, it is broadcast to avoid shuffling the large table. Otherwise a sort-merge
    join is used, and adaptive query execution (AQE) handles skewed keys. The result is the same either way.
    """
    materialized_df = materialize(df)
    return materialized_df.hint(
        "broadcast" if _is_broadcastable(materialized_df) else "merge"
    )


@dataclass(frozen=True)
class HashScreen:
    """Shuffle-free prefilter for rows whose 64-bit hash may belong to a set.

    A set within the broadcast limit is broadcast as is. A larger one is encoded as a blocked Bloom filter that
    fits the limit. The filter has no false negatives but allows false positives, so callers must verify matches.
    """

    blocks: DataFrame
    n_blocks: int | None = None

    @classmethod
    def of(cls, df: DataFrame, hash_expr: Column) -> "HashScreen":
        hashes_df = materialize(df.select(hash_expr.alias("hash")).distinct())
        if _is_broadcastable(hashes_df):
            return cls(hashes_df.select("hash", F.lit(-1).cast("long")))
        n_blocks = max(
            min(
                hashes_df.count() // _HASHES_PER_BLOCK,
                _limit(hashes_df) // _BYTES_PER_BLOCK,
            ),
            1,
        )
        return cls(
            materialize(
                hashes_df.groupBy(_bloom_block("hash", n_blocks)).agg(
                    F.bit_or(_bloom_mask("hash"))
                )
            ),
            n_blocks,
        )

    def split(self, df: DataFrame, hash_col: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` on ``hash_col`` into possible matches and definite non-matches."""
        block_col = unique_column_name(df, "block")
        bits_col = unique_column_name(df, "set_bits")
        blocks_df = F.broadcast(self.blocks.toDF(block_col, bits_col))
        joined_df = df.join(
            blocks_df, _bloom_block(hash_col, self.n_blocks) == F.col(block_col), "left"
        )
        is_candidate = F.isnotnull(block_col)
        if self.n_blocks:
            is_candidate &= (
                _bloom_mask(hash_col).bitwiseAND(F.bitwise_not(bits_col)) == 0
            )
        return joined_df.filter(is_candidate).drop(
            block_col, bits_col
        ), joined_df.filter(~is_candidate).drop(block_col, bits_col)

    def passing(self, df: DataFrame, hash_col: str = "hash") -> DataFrame:
        return self.split(df, hash_col)[0]


def join_by_digest(
    df: DataFrame, lookup_df: DataFrame, digest_col: str, id_col: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per ``digest_col`` value.

    ``lookup_df`` is broadcast if small. Otherwise ``df`` is prefiltered on the lookup digests, and only
    candidate matches are shuffled through ``salted_join``.
    """
    materialized_df = materialize(lookup_df)
    hash_col = unique_column_name(df, "key")
    if _is_broadcastable(materialized_df):
        return df.join(F.broadcast(materialized_df), digest_col, "left")
    candidates_df, unmatched_df = HashScreen.of(
        materialized_df, F.xxhash64(digest_col)
    ).split(df.withColumn(hash_col, F.xxhash64(digest_col)), hash_col)
    return (
        salted_join(candidates_df, materialized_df, digest_col, id_col)
        .unionByName(unmatched_df, allowMissingColumns=True)
        .drop(hash_col)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, id_col: str
) -> DataFrame:
    """Left join with a shuffle, salting hot keys whether or not they have a match.

    Spark's own skew handling is unreliable here: it uses compressed sizes, and duplicates compress to almost nothing.
    """
    salt_col = unique_column_name(df, "lane")
    hot_keys_df = find_hot_keys(df, join_key, salt_col)
    n_salts = F.coalesce(salt_col, F.lit(1))
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        salt_col, _salt(n_salts, id_col)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [join_key, salt_col], "left"
    ).drop(salt_col)


def find_hot_keys(df: DataFrame, key_col: str, n_salts_col: str) -> DataFrame:
    """Return keys with more rows than an average shuffle partition, with their salt counts in ``n_salts_col``.

    There are fewer hot keys than shuffle partitions, so the result is marked for broadcast.
    """
    counts_df = materialize(df.groupBy(key_col).agg(F.count("*").alias(n_salts_col)))
    (total_rows,) = counts_df.agg(F.sum(n_salts_col)).first()
    salt_counts_df = counts_df.withColumn(
        n_salts_col,
        F.ceil(F.col(n_salts_col) * get_shuffle_partitions(df) / (total_rows or 1)),
    )
    return F.broadcast(materialize(salt_counts_df.filter(F.col(n_salts_col) > 1)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on an integer ``join_key`` so that AQE can still handle skew.

    AQE cannot split skewed partitions when a join shares its shuffle with an aggregation. Joining on the
    bitwise complement of the key forces a separate shuffle.
    """
    inverted_df = agg_df.withColumn("inverted_key", F.bitwise_not(join_key)).drop(
        join_key
    )
    return df.join(
        inverted_df, F.bitwise_not(join_key) == F.col("inverted_key"), how
    ).drop("inverted_key")


def _salt(n_salts: Column, id_col: str) -> Column:
    """Assign each row a salt in ``[0, n_salts)``. Rows with the same ID are spread by their input partition.

    The salt does not depend on row order within a partition, so it is stable across task retries.
    """
    return (F.pmod(F.xxhash64(id_col), n_salts) + F.spark_partition_id()) % n_salts


def _bloom_block(hash_col: str, n_blocks: int | None) -> Column:
    return (
        F.shiftrightunsigned(hash_col, 6 * _BITS_PER_HASH) % n_blocks
        if n_blocks
        else F.col(hash_col)
    )


def _bloom_mask(hash_col: str) -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_col}, {6 * i}) & 63))"
        for i in range(_BITS_PER_HASH)
    )
    return F.expr(" | ".join(bit_exprs))


def _is_broadcastable(materialized_df: DataFrame) -> bool:
    (size_bytes,) = materialized_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (size_bytes or 0) <= _limit(materialized_df)


def _limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
