"""Consume both message feeds until stopped, and keep the portfolio up to date.

    python -m tickerlake.consume OUTPUT_FOLDER --messages FOLDER
    python -m tickerlake.consume OUTPUT_FOLDER --kafka kafka.bootstrap.servers=HOST:9092

Messages come from the Parquet files ``bar_messages`` and ``trade_messages`` in
FOLDER, or from Kafka; ``--kafka`` takes any option of Spark's Kafka source and
may be repeated. Raw, staged and rejected messages, the portfolio and all
progress are kept in OUTPUT_FOLDER, so the same command goes on where it was
stopped. With ``--once`` it ends when no message is left.
"""

from __future__ import annotations

import argparse
import signal
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerlake.session import table_path
from tickerlake.sources.messages import PRICES, TRADES
from tickerlake.streaming import ingest, portfolio


def start(spark: SparkSession, output: str, messages: str | None, kafka: dict[str, str],
          topics: dict[str, str]) -> list[StreamingQuery]:
    """Start the consumers of both feeds and the portfolio; all run until they are stopped."""
    queries, staged = [], {}
    for feed, table in ((PRICES, "bar_messages"), (TRADES, "trade_messages")):
        paths = ingest.FeedPaths(f"{output.rstrip('/')}/{feed.name}")
        stream = ingest.message_stream(spark, table_path(messages, table) if messages else None,
                                       {**kafka, "subscribe": topics[feed.name]} if kafka else None)
        queries += ingest.start_feed(spark, stream, feed, paths)
        staged[feed.name] = paths.staged
    table = portfolio.portfolio_table(spark, f"{output.rstrip('/')}/portfolio")
    queries.append(portfolio.start_portfolio(spark, staged["trades"], staged["prices"], table,
                                             f"{output.rstrip('/')}/_checkpoints/portfolio", available_now=False))
    return queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickerlake.consume", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("output")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="folder with files of messages")
    source.add_argument("--kafka", action="append", metavar="OPTION=VALUE", help="option of the Kafka source")
    parser.add_argument("--price-topic", default="stock_prices")
    parser.add_argument("--trade-topic", default="portfolio_transactions")
    parser.add_argument("--once", action="store_true", help="stop when all pending messages are consumed")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tickerlake-consume").getOrCreate()
    kafka = dict(option.split("=", 1) for option in args.kafka or [])
    queries = start(spark, args.output, args.messages, kafka, {"prices": args.price_topic, "trades": args.trade_topic})
    if args.once:
        ingest.drain(queries)
        return 0
    signal.signal(signal.SIGTERM, lambda *_: sys.exit(0))
    try:
        spark.streams.awaitAnyTermination()  # raises when a consumer fails
    except KeyboardInterrupt:
        pass
    finally:
        for query in queries:
            query.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
