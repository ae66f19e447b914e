"""Size thresholds at which operators switch from a simple plan to a partitioned plan.

Each is a Spark session setting. They control how work is divided and do not affect results beyond rounding.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A size limit that can be overridden in the session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Rows per block when a skewed group is split for a window or salted for a shuffle join.
BLOCK_ROWS = Limit("spark.wardlight.blockRows", 50_000)

# Target number of cells (input and computed) per task for windows and other steps that buffer their rows.
WINDOW_CELLS = Limit("spark.wardlight.windowCells", 12_000_000)

# Lookup tables above this size are shuffled instead of broadcast.
BROADCAST_BYTES = Limit("spark.wardlight.broadcastBytes", 32 << 20)

# Maximum series length for a single-task nearest-neighbour search. Tile sizes for longer series scale with it.
SEARCH_ROWS = Limit("spark.wardlight.searchRows", 20_000)

# Target number of training rows per partition, capped at one partition per core.
TRAINING_ROWS = Limit("spark.wardlight.trainingRows", 20_000)

# Maximum training rows a task caches in memory between tree levels, at 60 to 300 bytes each. 0 disables caching.
RESIDENT_ROWS = Limit("spark.wardlight.residentRows", 2_000_000)

# Tree levels that in-memory tasks grow before returning their trees, which bounds the work lost to a task failure.
# Also the checkpoint interval, under either plan, for fits that save their progress.
LEVELS_PER_STAGE = Limit("spark.wardlight.levelsPerStage", 500)

# Maximum number of Spark ML classifiers fitted concurrently on each fold.
MAX_CONCURRENT_FITS = Limit("spark.wardlight.fitsAtOnce", 4)

# Total bytes per core allowed for the working copies of concurrent fits. A fit that exceeds this runs alone.
FIT_BYTES = Limit("spark.wardlight.fitBytes", 256 << 20)

# Number of appends compacted into one commit. Compacted commits are merged the same way, unless over the byte limit.
COMMITS_PER_COMPACTION = Limit("spark.wardlight.commitsPerCompaction", 16)
COMPACTION_BYTES = Limit("spark.wardlight.compactionBytes", 4 << 30)

# Number of merges a keyed table stores as small deltas before it is fully rewritten.
MERGES_PER_REWRITE = Limit("spark.wardlight.mergesPerRewrite", 16)
