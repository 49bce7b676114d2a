from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from doorstep.llm.tiles import deal_into_tiles


def test_tiles_cover_required_pairs_once_and_limit_replication_of_probe_only_rows(
    spark,
):
    bucket_sizes = {
        "crowded": (15, 120),
        "small": (3, 4),
        "no hosts": (0, 30),
        "no guests": (35, 0),
    }
    rows = [
        (bucket, member, member >= n_primary)
        for bucket, (n_primary, n_probe_only) in bucket_sizes.items()
        for member in range(n_primary + n_probe_only)
    ]
    df = spark.createDataFrame(rows, "bucket string, member long, guest boolean")
    tiled_rows = deal_into_tiles(df, ["bucket"], "member", 10, F.col("guest")).collect()

    tiles = defaultdict(list)
    for row in sorted(tiled_rows):
        tiles[row.bucket, row.tile].append(row)
    pair_counts = Counter(
        (left[:3], right[:3])
        for tile in tiles.values()
        for left, right in combinations(tile, 2)
        if left.side == -right.side and not left.guest
    )
    assert pair_counts == {
        (a, b): 1 for a, b in combinations(rows, 2) if a[0] == b[0] and not a[2]
    }
    assert sum(row.guest for row in tiled_rows if row.bucket == "crowded") == 2 * 120
    assert max(map(len, tiles.values())) < 30
