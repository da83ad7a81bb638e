"""Size thresholds for choosing between execution strategies.

A limit never changes an exact result: work that exceeds it uses a different strategy. Each can be set on the session,
for example ``spark.conf.set("spark.affinity.broadcastRows", 200000)``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Maximum rows of a narrow table that a task may hold in a hash table, for a broadcast or one shuffle partition.
BROADCAST_ROWS = Limit("spark.affinity.broadcastRows", 1_000_000)

# The same limit in bytes, which is reached first by tables with long strings or arrays.
BROADCAST_BYTES = Limit("spark.affinity.broadcastBytes", 128 * 2**20)

# Maximum rows per key in one task. Keys with more rows are split into slices.
SLICE_ROWS = Limit("spark.affinity.sliceRows", 200_000)

# Maximum matches that one task produces per join key. Keys with more matches are split into a grid of cells.
SLICE_PAIRS = Limit("spark.affinity.slicePairs", 1_000_000)

# Maximum ratings per user or business that may be packed into one value. Longer histories remain as rows.
PROFILE_ENTRIES = Limit("spark.affinity.profileEntries", 2_000)

# Maximum edges in a component or block that one task searches in memory. Larger ones use a join-based search.
SEARCH_EDGES = Limit("spark.affinity.searchEdges", 2_000_000)

# Maximum roots times edges that a join-based search keeps on disk at once. Beyond this, roots are processed in batches.
SEARCH_STEPS = Limit("spark.affinity.searchSteps", 2_000_000_000)

# Maximum roots per component for searching a large graph directly. With more, it is cheaper to reduce the graph first.
UNREDUCED_ROOTS = Limit("spark.affinity.unreducedRoots", 32)

# Maximum edges in a subgraph that one task decomposes in a single run. The worst case is cubic in this number: a few
# minutes. Larger subgraphs have their edges removed in rounds, and the removals are saved after each round.
REMOVAL_EDGES = Limit("spark.affinity.removalEdges", 3_000)

# Maximum arcs that a task traverses in one such round, which takes a minute or two.
ROUND_ARCS = Limit("spark.affinity.roundArcs", 5_000_000_000)

# Maximum arcs that a single task traverses per removal. Longer searches justify a Spark job that distributes the roots.
REMOVAL_ARCS = Limit("spark.affinity.removalArcs", 100_000_000)

# Maximum blocks that have edges removed concurrently in a subgraph too large for one task. Higher values need fewer
# rounds but may waste work.
REMOVAL_BLOCKS = Limit("spark.affinity.removalBlocks", 64)

# Edge count at which a single task finishes processing a contracted graph. Above it, contraction continues.
CONTRACTED_EDGES = Limit("spark.affinity.contractedEdges", 100_000)

# Rows per file of a stream's history. A key lookup reads about one such file in each of a few directories.
LOOKUP_ROWS = Limit("spark.affinity.lookupRows", 250_000)

# Maximum lookup keys inlined in a pushdown filter, so that only the matching pages of each file are read.
LOOKUP_KEYS = Limit("spark.affinity.lookupKeys", 512)

# Minimum baskets that must contain an itemset's rarest item before the itemset may be counted with bitmaps.
BITMAP_BASKETS = Limit("spark.affinity.bitmapBaskets", 256)
