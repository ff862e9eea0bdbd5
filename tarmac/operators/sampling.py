"""Labels, repeatable keyed samples and cross-validation folds.

Samples are drawn with a keyed MD5 hash of the flight id rather than a random
number generator: a row is kept or dropped by its id alone, so the sample is
the same on any number of partitions, in any order, on every re-run, and all
rows of one id share their fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import delay_label, hash_below, keyed_hash

SAMPLE_SALT = "36"
FOLD_SALT = "fold36"
ON_TIME_KEEP = 0.29
PREVIEW_FRACTION = 0.01

CATEGORICAL = ("carrier", "origin", "dest", "dofW")
NUMERIC_FEATURES = ("crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist")


def with_label(flights: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Adds `label`: 1.0 when departure delay >= threshold, 0.0 below, NULL if unknown."""
    return flights.withColumn("label", delay_label("depdelay", threshold))


def eligible_condition() -> Column:
    """True when the id, the label and the nine model inputs are present (and not NaN)."""
    cond = F.col("_id").isNotNull() & F.col("label").isNotNull()
    for c in CATEGORICAL + ("crsdephour",):
        cond = cond & F.col(c).isNotNull()
    for c in ("crselapsedtime", "crsarrtime", "crsdeptime", "dist"):
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def eligible(flights: DataFrame) -> DataFrame:
    """Labelled rows whose id and nine model inputs are all present (and not NaN)."""
    return flights.where(eligible_condition())


def bernoulli_sample(flights: DataFrame, fraction: float = PREVIEW_FRACTION, salt: str = SAMPLE_SALT) -> DataFrame:
    """Rows whose id hashes into the kept `fraction`; rows without id are left out."""
    return flights.where(F.col("_id").isNotNull() & hash_below(salt, "_id", fraction))


def stratified_sample(labelled: DataFrame, fractions: dict[float, float] | None = None,
                      salt: str = SAMPLE_SALT) -> DataFrame:
    """Keeps each label's rows with its keep probability; unlisted labels are dropped.

    The default keeps every delayed row and 29% of on-time rows (a keep
    probability, not a target share).
    """
    return labelled.where(keep_condition(fractions, salt))


def keep_condition(fractions: dict[float, float] | None = None, salt: str = SAMPLE_SALT) -> Column:
    """True when a labelled row is kept by the stratified sample."""
    fractions = fractions if fractions is not None else {1.0: 1.0, 0.0: ON_TIME_KEEP}
    cond = F.lit(False)
    for label, frac in fractions.items():
        keep = F.lit(True) if frac >= 1.0 else hash_below(salt, "_id", frac)
        cond = cond | ((F.col("label") == F.lit(float(label))) & keep)
    return F.col("_id").isNotNull() & cond


def downsample(train: DataFrame) -> DataFrame:
    """The training downsample: eligible rows, every delayed one and 29% of on-time ones."""
    return stratified_sample(eligible(with_label(train)))


def with_fold(df: DataFrame, n_folds: int = 3, salt: str = FOLD_SALT) -> DataFrame:
    """Adds `fold` in [0, n_folds) from the keyed hash of the id."""
    return df.withColumn("fold", F.pmod(keyed_hash(salt, "_id"), F.lit(n_folds)).cast("int"))
