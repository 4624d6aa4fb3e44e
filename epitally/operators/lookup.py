"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.execution import coalesce_for_sketches, is_small, materialize

# Keys above this fraction of the rows are salted, to limit the rows one key sends to a single task.
HOT_KEY_SHARE = 0.001
_NUM_SALT_BUCKETS = 1000
_SALT_COL = "_salt"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup_df`` and join it to ``df``; see :class:`Lookup`."""
    return Lookup(materialize(lookup_df), keys).join(df, how)


class Lookup:
    """A stored or materialized lookup table with one row per key. Joins are null-safe.

    The table's size is checked once, and it is broadcast only if small. Otherwise a shuffle join is
    used, with the other side's hot keys salted to spread them across tasks.

    With ``prefer_hashing``, a shuffle hash join avoids sorting the other side, provided each
    partition of the table fits in memory.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], prefer_hashing: bool = False
    ):
        if not keys:
            raise ValueError(
                "A lookup needs a key; to treat all rows as one group, add a constant"
            )
        self.table = table
        self._keys = list(keys)
        self._prefer_hashing = prefer_hashing
        self.is_small = is_small(table)

    def join(
        self, df: DataFrame, how: str = "inner", keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table to ``df``.

        Hot key detection takes an extra pass; ``keys_from`` can supply a cheaper source of the same
        keys. A stream cannot be scanned in advance, so it needs ``keys_from`` with likely hot keys.
        """
        keys_from = df if keys_from is None else keys_from
        if keys_from.isStreaming:
            raise ValueError(
                "To join a stream, give a table of its frequent keys as keys_from"
            )
        if self.is_small:
            return _join(df, F.broadcast(self.table), self._keys, how)
        return self._salted_join(df, how, keys_from)

    def _salted_join(self, df: DataFrame, how: str, keys_from: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(*self._keys)
        hashes = coalesce_for_sketches(keys_from.select(key_hash.alias("key")))
        is_hot_key = key_hash.isin(hashes.freqItems(["key"], HOT_KEY_SHARE).first()[0])
        # Salt by input partition ID: unlike a random salt, it is reproducible on task retry.
        salt = F.when(
            is_hot_key, F.pmod(F.spark_partition_id(), F.lit(_NUM_SALT_BUCKETS))
        ).otherwise(0)
        all_salts = F.sequence(
            F.lit(0), F.when(is_hot_key, _NUM_SALT_BUCKETS - 1).otherwise(0)
        )
        replicated_df = self._hinted(
            self.table.withColumn(_SALT_COL, F.explode(all_salts))
        )
        salted_df = df.withColumn(_SALT_COL, salt)
        return _join(salted_df, replicated_df, [*self._keys, _SALT_COL], how).drop(
            _SALT_COL
        )

    def _hinted(self, table: DataFrame) -> DataFrame:
        """Add a join hint. Unlike a sort, a hash table cannot spill to disk, so check size first."""
        conf = table.sparkSession.conf
        use_hash_join = self._prefer_hashing and is_small(
            table, int(conf.get(_SHUFFLE_PARTITIONS_CONF))
        )
        return table.hint("shuffle_hash" if use_hash_join else "merge")


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
