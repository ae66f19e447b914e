"""Batch and partition size limits for the corpus operators.

Each limit is a session setting and does not affect results. The defaults assume about 1.5 GB of memory per core.
"""

from wardlight.limits import Limit

# Bytes of text per tokenized block.
BLOCK_BYTES = Limit("spark.wardlight.llm.blockBytes", 4 << 20)

# Number of n-gram or window entries aggregated by one task.
SHARD_ENTRIES = Limit("spark.wardlight.llm.shardEntries", 2_000_000)

# Maximum messages a block sends to shard tasks. Larger shard counts use relays, at the cost of one shuffle per hop.
FAN_OUT = Limit("spark.wardlight.llm.fanOut", 1024)

# Bytes of shingle sets per bucket. One task compares a bucket with another of the same size.
BUCKET_BYTES = Limit("spark.wardlight.llm.shelfBytes", 4 << 20)

# Number of edges one task contracts at a time when computing connected components.
TASK_EDGES = Limit("spark.wardlight.llm.taskEdges", 1_000_000)

# Bytes of vectors, as doubles, per index tile searched by a task and per query batch.
VECTOR_BYTES = Limit("spark.wardlight.llm.vectorBytes", 32 << 20)

# Bytes of benchmark text whose windows are broadcast at a time. The window index is about twelve times this size.
BENCHMARK_BYTES = Limit("spark.wardlight.llm.benchmarkBytes", 16 << 20)
