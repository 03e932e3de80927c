"""Fixed settings shared by the whole package."""

# Fingerprint layout: 1024 bits held as 16 signed 64-bit words.  Bit b lives in
# word b // 64 at position b % 64 (0 = least significant).  Stored as 128 bytes,
# each word big-endian, words in order.
N_BITS = 1024
N_WORDS = 16
FP_BYTES = 128

# Default number of neighbours returned by a search request.
DEFAULT_K = 20

# Default number of index entries per shard.
DEFAULT_SHARD_SIZE = 100_000

# Seed of the plus/minus-one projection behind the sign codes.
DEFAULT_LSH_SEED = 0

# SMILES tokens: bracket atoms, two-letter organic atoms, one-letter organic
# atoms, aromatic atoms, two-digit ring labels, one-digit ring labels, and
# bond / branch / dot symbols.  Alternatives are tried in this order.
SMILES_TOKEN_PATTERN = r"\[[^\]]+\]|Br|Cl|[BCNOPSFI]|[bcnops]|%[0-9]{2}|[0-9]|[-=#$:/\\.()]"

# Largest number of query fingerprints sent whole to every task (about 14 MB
# at 100,000).  Beyond it
# the search switches to tiles of queries and candidates.
MAX_BROADCAST_QUERIES = 100_000

# Query and candidate tile sizes for the tiled search path.
QUERY_TILE = 32_768
CANDIDATE_TILE = 262_144

# Largest small-side row count joined by broadcast; beyond it, a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000

# Largest group a single task may rank with a window; beyond it the ranking
# uses range-partitioned global positions.
MAX_WINDOW_GROUP = 2_000_000
