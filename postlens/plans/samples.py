"""Exact stratified samples of the combined table and their de-identified exports.

Three independent draws, each fixed by the seed and its own name: 10% of all
rows, 25% of the English rows and 10% of the Russian rows, per cell of
calendar quarter x follower band (a NULL quarter or band is a cell of its
own). The English and Russian samples are drawn from the full table, not from
the first sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.sampling import DEFAULT_SEED, exact_stratified_sample
from postlens.plans.cleaning import ROLLUP_KEYS
from postlens.plans.merging import STRATA

# name -> (language filter or None, fraction)
SAMPLES = {
    "all": (None, 0.1),
    "en": ("en", 0.25),
    "ru": ("ru", 0.1),
}

# Export names of the combined table and of each sample.
EXPORT_NAMES = {"combined": None, "sample_all": "all", "sample_en": "en", "sample_ru": "ru"}


def stratified_sample(days: DataFrame, name: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One of the three planned samples (``all``, ``en`` or ``ru``)."""
    language, fraction = SAMPLES[name]
    rows = days if language is None else days.where(F.col("tweet_language") == language)
    return exact_stratified_sample(rows, STRATA, fraction, name, seed, key_cols=ROLLUP_KEYS)


def exports(days: DataFrame, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """The four exports, each without ``user_screen_name``.

    Named accounts keep their handle in ``user_name``; dropping the screen
    name column does not anonymise them.
    """
    out = {}
    for export, sample in EXPORT_NAMES.items():
        df = days if sample is None else stratified_sample(days, sample, seed)
        out[export] = df.drop("user_screen_name")
    return out
