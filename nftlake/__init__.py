"""NFT market analytics on Spark.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet
scan and plan partial aggregation. Table readers and writers live in
``nftlake.sources``; end-to-end jobs that read a folder of tables and write
result tables live in ``nftlake.plans``; incremental and streaming jobs live
in ``nftlake.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
