"""Seeded hash split of ratings into training and test.

A rating's side depends only on the seed and its (user, movie) pair: the first 8 hex
digits of ``md5('<seed>:<userId>:<movieId>')``, read as an unsigned 32-bit number, form
its bucket, and the rating is training when the bucket is below
``floor(train_fraction * 2**32)``. The label therefore does not depend on row order,
partitioning or the other rows, needs no sort or shuffle, and all ratings of one pair land
on the same side. The same rule is easy to state in SQL, which makes it testable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.schema import ITEM, USER

DEFAULT_SEED = 123
DEFAULT_TRAIN_FRACTION = 0.8
BUCKETS = 2**32


def train_threshold(train_fraction: float = DEFAULT_TRAIN_FRACTION) -> int:
    """Buckets below this value are training: ``floor(train_fraction * 2**32)``."""
    if not 0.0 <= train_fraction <= 1.0:
        raise ValueError(f"train_fraction must lie in [0, 1], got {train_fraction}")
    return math.floor(train_fraction * BUCKETS)


def split_bucket(seed: int = DEFAULT_SEED, user: str = USER, item: str = ITEM) -> Column:
    """Unsigned 32-bit bucket of a rating: the first 8 hex digits of md5('seed:user:item')."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(user).cast("string"), F.col(item).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_train(
    seed: int = DEFAULT_SEED,
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
    user: str = USER,
    item: str = ITEM,
) -> Column:
    """True for training ratings under the hash split."""
    return split_bucket(seed, user, item) < F.lit(train_threshold(train_fraction))


def fold_of(seed: int = DEFAULT_SEED, folds: int = 5, user: str = USER, item: str = ITEM) -> Column:
    """Cross-validation fold of a rating: its hash bucket modulo ``folds``."""
    return F.pmod(split_bucket(seed, user, item), F.lit(folds)).cast("int")


def row_draw(seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1) for each row of a stored table, fixed by the seed, the row's file
    and its place there, however the files are dealt to tasks. The table must be read from
    files; files of a partitioned table may share names, so their partition counts too."""
    file = F.regexp_extract("_metadata.file_path", r"((?:[^/]+=[^/]*/)*[^/]+)$", 1)
    place = F.xxhash64(F.lit(seed), file, F.col("_metadata.row_index"))
    return F.pmod(place, F.lit(1 << 52)) / float(1 << 52)
