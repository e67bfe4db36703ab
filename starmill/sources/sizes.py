"""DataFrame size estimates that do not trigger a Spark job."""

from pyspark.sql import DataFrame


def source_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the distinct file sources and local relations that `rows` reads.

    Spark's estimate for a derived table multiplies the sizes of both sides of every join, so it is not a
    useful bound. The source size is an upper bound for any query without row fan-out.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(source.computeStats().sizeInBytes()) for source in sources.values())


def fits_broadcast(rows: DataFrame, *other_dfs: DataFrame) -> bool:
    """Whether the sources of `rows`, with those of `more`, are within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        sum(map(source_bytes, (rows, *other_dfs)))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
