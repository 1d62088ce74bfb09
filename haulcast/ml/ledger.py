"""Persistent cache of completed fits, used to resume an interrupted hyperparameter search.

Entries are keyed by a hash of everything that determines the result: the data, the preprocessing, the config with its
seed, and the fold. Changing a row or seed therefore never hits a stale entry, and no invalidation is needed.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from haulcast.functions.values import quoted
from haulcast.ml.classifiers import ModelConfig
from haulcast.sources import files
from haulcast.sources.versions import VersionedFolder

_ENTRY_FILE = "_entry.json"


def compute_fingerprint(df: DataFrame) -> str:
    """Hash a DataFrame's schema and rows in one pass, independent of row order and storage layout."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_args = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in df.columns
    )
    row_count, checksum = df.agg(
        count("*"), expr(f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(38)))")
    ).first()
    return _hash_json([df.dtypes, row_count, str(checksum)])


@dataclass(frozen=True)
class FitCacheEntry:
    """A fit's metrics (``figures``) and the directory that holds any larger artifacts."""

    folder: str
    figures: dict


@dataclass(frozen=True)
class FitCache:
    """Completed fits stored under ``root`` and scoped to a ``context``, such as a data fingerprint.

    Each entry has its own directory, so any number of fits can write their results concurrently.
    """

    spark: SparkSession
    root: str
    context: Mapping[str, object] = field(default_factory=dict)

    def within(self, **context: object) -> FitCache:
        """Return a cache whose context also includes the given values."""
        return replace(self, context={**self.context, **context})

    def find(self, config: ModelConfig, fold: int | None) -> FitCacheEntry | None:
        """Look up the entry for ``config`` fitted with ``fold`` held out, or on all rows if ``fold`` is None."""
        versions = self._folder(self._key(config, fold)).versions()
        if not versions:
            return None
        folder = versions[max(versions)]
        return FitCacheEntry(
            folder,
            json.loads(files.read_text(self.spark, f"{folder}/{_ENTRY_FILE}"))[
                "figures"
            ],
        )

    @contextmanager
    def record(self, config: ModelConfig, fold: int | None) -> Iterator[FitCacheEntry]:
        """Yield an entry to populate. It is committed only if the ``with`` block succeeds."""
        key = self._key(config, fold)
        with self._folder(key).new_version() as folder:
            entry = FitCacheEntry(folder, {})
            yield entry
            files.write_text(
                self.spark,
                f"{folder}/{_ENTRY_FILE}",
                json.dumps({**key, "figures": entry.figures}),
            )

    def _key(self, config: ModelConfig, fold: int | None) -> dict:
        return {
            **self.context,
            "family": type(config).__name__,
            "setting": asdict(config),
            "fold": fold,
        }

    def _folder(self, key: dict) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{_hash_json(key)}")


def _hash_json(value: object) -> str:
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:32]
